"""I/O utilities for reading the warehouse and writing tables, exports and intermediate results."""
