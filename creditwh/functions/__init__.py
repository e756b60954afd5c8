"""Column expressions: date decoding, business labels and type conformance."""
