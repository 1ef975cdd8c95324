"""Column expressions: tokenizers, time parsing, JSON codecs and report lines."""
