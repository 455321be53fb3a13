"""Data quality checks for registry deliveries and audits of the reporting rules."""
