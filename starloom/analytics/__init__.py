"""Additional reports on customers, craftsmen, products and the platform."""
