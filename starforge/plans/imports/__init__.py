"""Ingestion of raw files and documents: JSON person records, promotion lists and XML surveys."""
