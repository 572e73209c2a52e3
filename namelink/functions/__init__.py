"""Column expressions: name keys, strict number parsing, trigram sets."""
