"""Column expressions: text, strict conversions, dates, JSON and XML."""
