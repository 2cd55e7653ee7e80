"""Column expressions for wall-clock durations, weighted statistics and CSV parsing."""
