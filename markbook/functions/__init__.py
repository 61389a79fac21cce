"""Column expressions for top list fields."""
