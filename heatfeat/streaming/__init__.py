"""Structured Streaming jobs that incrementally update tables from out-of-order data."""
