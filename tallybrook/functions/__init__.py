"""Column expressions: text normalization, descriptor rules, strict JSON parsing and name similarity."""
