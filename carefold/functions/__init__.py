"""Column expressions for JSON, dates and personal identifiers."""
