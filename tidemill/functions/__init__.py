"""Column expressions, and conversions between Arrow and NumPy for use inside tasks."""
