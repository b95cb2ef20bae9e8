"""Data exports: flat JSON, nested JSON and sorted files."""
