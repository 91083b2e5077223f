"""Column expressions for parsing, formatting, tokenization and deterministic random values."""
