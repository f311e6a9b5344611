"""Column functions and their supporting NumPy helpers."""
