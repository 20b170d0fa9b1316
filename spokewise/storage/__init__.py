"""Storage for Parquet output tables and scratch space for intermediate results."""
