"""Column expressions: text cleaning steps."""
