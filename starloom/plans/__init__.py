"""The batch jobs: load the warehouse, compute the customer report, refresh the mart."""
