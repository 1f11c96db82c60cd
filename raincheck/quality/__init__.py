"""Data quality checks and profiles. Each returns a table of findings without modifying any data."""
