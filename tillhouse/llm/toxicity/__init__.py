"""Toxicity scoring with a factorization machine over hashed terms."""
