"""Column expressions on vectors and text."""
