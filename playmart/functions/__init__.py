"""Column expressions for date parts, text cleaning and JSON values."""
