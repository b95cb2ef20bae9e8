"""Pre-load data quality: profiling, constraint checks and reconciliation."""
