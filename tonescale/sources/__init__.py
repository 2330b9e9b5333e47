"""Readers and writers for input tables, review CSV files, stored splits and result tables."""
