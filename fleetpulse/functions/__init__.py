"""Column expressions: time handling, event measures, quality rules and statistics."""
