"""Column expressions: business rules, text matching, Brazilian number formats."""
