"""Parse free-text model responses into advice tables and validate the advice."""
