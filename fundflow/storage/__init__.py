"""Storage for job results: scratch folders, Parquet tables and SQL databases."""
