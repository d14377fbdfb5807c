"""Storage layer: Parquet tables with atomic commits, catalog tables and scratch space."""
