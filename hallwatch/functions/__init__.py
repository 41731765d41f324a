"""Column expressions: time arithmetic, measures, rule bands and the JSON wire formats."""
