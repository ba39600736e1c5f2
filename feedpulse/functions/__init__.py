"""Column expressions shared by the operators: JSON access, words, event time."""
