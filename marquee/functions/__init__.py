"""Column expressions shared by the operators: text, exact rounding, UUIDs."""
