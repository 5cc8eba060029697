"""Storage I/O for input feeds, tables and scratch space."""
