"""Metrics and rankings for the dashboard."""
