"""The customer report, computed from the star schema."""
