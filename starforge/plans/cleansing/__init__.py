"""Customer data cleansing: city standardization, deduplication and household grouping."""
