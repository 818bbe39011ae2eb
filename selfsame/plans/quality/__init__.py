"""Data quality checks on the feeds, the exclusion list and the published tables."""
