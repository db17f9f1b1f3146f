"""Column expressions: text cleaning, tokenizing, sentiment and tags."""
