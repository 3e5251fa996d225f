"""Cleaning, validating and scoring raw job records."""
