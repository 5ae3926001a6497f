"""Entity annotation: find lexicon forms in text and ground them to vocabulary entries."""
