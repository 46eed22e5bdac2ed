"""Column expressions: text parsing, calendar attributes and indicators."""
