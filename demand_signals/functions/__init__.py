"""Column expressions: dates, safe arithmetic, CSV fields, name similarity and tail probabilities."""
