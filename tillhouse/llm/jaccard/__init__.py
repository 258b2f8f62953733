"""Exact Jaccard similarity join on word shingles. ``join`` defines the operators; other modules implement the steps."""
