"""Storage access for landing files, partitioned Parquet tables and shared scratch space."""
