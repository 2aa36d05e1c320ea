"""Column expressions: cell parsers, week labels, time conversions and text predicates."""
