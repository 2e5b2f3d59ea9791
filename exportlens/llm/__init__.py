"""Operators that prepare web text as training data: filtering, deduplication, cleaning, tokenisation."""
