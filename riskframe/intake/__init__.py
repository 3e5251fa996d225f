"""Ingestion of external CSV files with varying headers."""
