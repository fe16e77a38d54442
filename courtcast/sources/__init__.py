"""Readers and writers for source tables, CSV files, API responses and output tables."""
