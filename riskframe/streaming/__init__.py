"""Structured Streaming jobs whose results are independent of batch boundaries and arrival order."""
