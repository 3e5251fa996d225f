"""Data quality diagnostics for quarantined records and for bad data that passes validation."""
