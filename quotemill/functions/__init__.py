"""Column expressions for dates, times, prices and trend labels."""
