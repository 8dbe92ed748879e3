"""A workforce and sales data warehouse on Spark, with validated loads, reports, audits, streaming jobs and models."""
