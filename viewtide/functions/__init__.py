"""Column expressions: lenient field parsers, strict JSON parsers and UTC timestamp arithmetic."""
