"""Column expressions, and NumPy helpers for point-to-center distances."""
