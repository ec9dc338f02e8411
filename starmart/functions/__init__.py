"""Column expressions for text, money, dates, distances and field parsing."""
