"""Project and publication search: criteria, pagination, extracts and batch request processing."""
