"""Parse incoming CSV files into typed rows and merge them into stored tables."""
