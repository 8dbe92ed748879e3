"""Storage layer: typed Parquet tables with atomic commits, and scratch space."""
