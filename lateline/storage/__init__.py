"""Storage for job output: scratch tables and crash-safe Parquet tables."""
