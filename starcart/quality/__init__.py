"""Data quality checks for keys, required columns, foreign keys and price history, plus listings for manual review."""
