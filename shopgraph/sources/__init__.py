"""Readers and writers for input tables, CSV files, databases, scratch space and stored tables."""
