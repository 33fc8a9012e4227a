"""Read the source systems and normalize their orders to a common schema."""
