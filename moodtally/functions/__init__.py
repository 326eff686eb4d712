"""Column expressions: tokenizer, text cleaning, hash split, count-row JSON."""
