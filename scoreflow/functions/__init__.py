"""Column expressions: payload decoding and parsing, tokenizers, time formats, JSON maps."""
