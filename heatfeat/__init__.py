"""Features, data quality checks and end-point models for steel converter heats, built on Spark."""

__version__ = "0.1.0"
