"""Column expressions: cleaning rules for numeric text, label parsing, and predicates."""
