"""Column expressions shared by the operators: time, money, text and JSON."""
