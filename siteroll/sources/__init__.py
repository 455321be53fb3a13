"""Readers for the registry and its auxiliary files: Parquet, SQL databases, CSV and workbooks."""
