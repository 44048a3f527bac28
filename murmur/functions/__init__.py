"""Column expressions: payload decoding, JSON handling and text cleaning."""
