"""Data quality reports for the source tables and the features built on them."""
