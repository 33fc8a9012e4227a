"""The customer report mart and its incremental refresh."""
