"""I/O for the landing folder, lake tables and scratch space."""
