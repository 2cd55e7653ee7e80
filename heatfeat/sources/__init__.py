"""Data sources and sinks: directories, catalog tables, text files and submissions."""
