"""Job title normalization and title-to-domain mapping."""
