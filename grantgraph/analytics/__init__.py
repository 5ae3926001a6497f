"""Reports on funding, outcomes, entities, people and data quality."""
