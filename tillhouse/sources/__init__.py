"""Readers and writers for input datasets, CSV, JSON, tables and shared scratch space."""
