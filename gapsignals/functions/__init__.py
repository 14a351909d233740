"""Column expressions shared by the operators: market time, arithmetic and gap rules."""
