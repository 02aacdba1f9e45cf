"""Column expressions for edge list parsing, UTC time arithmetic and label normalization."""
