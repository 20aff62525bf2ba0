"""Input and output formats: published CSV files, raw deliveries, listing pages and exports."""
