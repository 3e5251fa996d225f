"""Risk, domain and job family models trained on work profile features."""
