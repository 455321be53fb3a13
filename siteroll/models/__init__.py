"""Spark ML models that impute or refine registry data."""
