"""Column expressions for timestamps, numbers, names and JSON payloads."""
