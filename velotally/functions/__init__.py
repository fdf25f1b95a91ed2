"""Column expressions for times, numbers and names."""
