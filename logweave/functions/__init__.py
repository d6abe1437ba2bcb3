"""Column expressions and text layouts shared by the operators."""
