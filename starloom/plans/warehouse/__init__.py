"""The star schema of orders, and the jobs that load and repair it."""
