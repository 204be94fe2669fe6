"""Column expressions: dates, cleaning rules, units, arrays and distances."""
