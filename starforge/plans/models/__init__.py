"""Models learnt from the warehouse's data."""
