"""Data quality checks on the raw feeds, the staging tables and the star schema."""
