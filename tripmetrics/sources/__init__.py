"""I/O for Parquet layers, lookup files, date-partitioned tables and document collections."""
