"""Column expressions and version pickers shared by all operators."""
