"""Data quality checks and profiling to detect problems in the source and master before they break a load."""
