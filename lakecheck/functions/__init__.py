"""Column expressions: value parsing, normalisation and validation rules."""
