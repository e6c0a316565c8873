"""Column expressions: predicates and derived labels."""
