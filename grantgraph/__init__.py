"""Build an annotated, searchable property graph from research-grant exports with Apache Spark."""

__version__ = "0.1.0"
