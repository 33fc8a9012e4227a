"""Spark jobs that load marketplace orders into a star schema and refresh customer reports."""
