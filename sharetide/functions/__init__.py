"""Column expressions: calendar quarters, ratios, names and feature vectors."""
