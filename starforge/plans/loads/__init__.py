"""Star schema loads: dimensions, facts, the high-water mark and the run log."""
