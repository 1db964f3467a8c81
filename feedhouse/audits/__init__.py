"""Read-only data quality checks for staged files and raw tables."""
