"""Models trained on the data. All are deterministic, regardless of input partitioning."""
