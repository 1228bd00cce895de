"""Column expressions for text, match keys, scores and display formats."""
