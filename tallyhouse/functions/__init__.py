"""Column expressions for text, dates and money. All are built-in Spark expressions, not UDFs."""
