"""Column expressions shared by the operators: time, hashing and text."""
