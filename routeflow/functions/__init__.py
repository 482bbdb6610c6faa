"""Column expressions for JSON text, dates, times and paths."""
