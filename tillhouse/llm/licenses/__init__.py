"""Detection of licence and rights statements in text using ordered signature rules."""
