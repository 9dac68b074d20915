"""Column expressions for string parsing and formatting, date arithmetic and measures."""
