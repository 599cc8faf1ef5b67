"""Column expressions shared by the operators: geometry, time parsing, text rules."""
