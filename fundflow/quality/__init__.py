"""Data quality checks on files, report lines and stored facts, to detect data loss, load failures and bad values."""
