"""Readers and writers: stored tables, download folders, delimited text, JSON and versioned output."""
