"""Data quality checks: pre-load on the landed lines and post-load on the warehouse."""
