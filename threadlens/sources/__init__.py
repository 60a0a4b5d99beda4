"""I/O for Parquet tables, gzipped CSV, restartable outputs and scratch storage."""
