"""Ingestion and analysis of semicolon-delimited room sensor logs."""
