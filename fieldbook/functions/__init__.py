"""Column expressions: dates, names, coordinates and ratios."""
