"""Column expressions used by the operators (dates, money, text)."""
