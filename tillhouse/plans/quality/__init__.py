"""Data quality checks and table profiling."""
