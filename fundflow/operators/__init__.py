"""General-purpose DataFrame operations designed to handle data skew."""
