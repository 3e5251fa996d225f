"""Risk metrics that go beyond the dashboard's averages."""
