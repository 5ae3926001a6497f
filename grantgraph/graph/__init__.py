"""Build, load and query the property graph of projects, entities and outcomes."""
