"""Column expressions: pair arithmetic, line formats, UTC dates and short vectors."""
