"""Column expressions for money, dates and CSV fields."""
