"""Data quality checks and repairs for the quote history and its source feeds."""
