"""Parquet storage with atomic commits, and scratch folders for jobs."""
