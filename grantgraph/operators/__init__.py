"""General-purpose DataFrame operators and graph algorithms that stay parallel under key skew."""
