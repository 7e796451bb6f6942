"""Structured Streaming jobs over the report feed and landed CSV files."""
