"""Column expressions: payload parsing, zone lookup, time and text helpers."""
