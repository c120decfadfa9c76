"""Readers that load tables, input files and databases as typed DataFrames."""
