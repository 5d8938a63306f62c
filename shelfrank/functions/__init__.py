"""Column expressions: ids, text parsing, keyword patterns and scores."""
