"""Output storage: shared scratch space, versioned Parquet tables and workbooks."""
