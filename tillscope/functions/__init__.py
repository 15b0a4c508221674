"""Column expressions: flags, parsing, rounding and ranking helpers."""
