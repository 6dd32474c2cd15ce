"""I/O for input tables, job outputs, saved models and shared scratch space."""
