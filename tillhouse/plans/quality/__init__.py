"""Data quality: source profiling, recorded checks and staging reconciliation."""
