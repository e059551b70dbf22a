"""Storage layer: plain Parquet, CSV and JSON folders on any file system accessible to Spark."""
