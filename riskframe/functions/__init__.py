"""Column expressions for numeric parsing, category normalization and derived features."""
