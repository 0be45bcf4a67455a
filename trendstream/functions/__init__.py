"""Column expressions: JSON decoding, text cleaning and token rules."""
