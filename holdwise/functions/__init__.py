"""Column-level building blocks: parsing, repair and flag expressions."""
