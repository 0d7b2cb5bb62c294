"""Column expressions shared by the operators: JSON log fields, time parts, text tokens."""
