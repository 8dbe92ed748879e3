"""Data quality checks: source data issues, rows rejected or dropped during loads, and their impact."""
