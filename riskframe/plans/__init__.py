"""Batch jobs for the pipeline from raw CSV to dashboard. Each reads and writes storage paths."""
