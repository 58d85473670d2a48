"""Readers for CSV files, landing folders, message logs and generated tables."""
