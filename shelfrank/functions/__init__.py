"""Column expressions and small numpy helpers used by the operators."""
