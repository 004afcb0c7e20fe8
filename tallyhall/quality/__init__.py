"""Data quality checks for issues in the extracts that would make reports drop or merge rows."""
