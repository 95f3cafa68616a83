"""Column expressions and ordered-scan helpers used by the operators."""
