"""Data quality checks, audits and reconciliations for the sources, warehouse and mart."""
