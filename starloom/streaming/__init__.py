"""Structured Streaming jobs for the warehouse load, the report and running totals."""
