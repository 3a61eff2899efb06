"""Table I/O for Parquet, CSV, versioned tables and the shared workspace."""
