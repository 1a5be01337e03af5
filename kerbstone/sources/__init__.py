"""I/O for CSV, Parquet, versioned tables and the shared working directory."""
