"""Models trained on project text, attributes and links."""
