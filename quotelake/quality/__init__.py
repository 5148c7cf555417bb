"""Data quality checks for file arrivals, raw quotes, snapshots and the stored table."""
