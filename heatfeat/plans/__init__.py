"""Resumable end-to-end jobs that chain ingestion, features and models."""
