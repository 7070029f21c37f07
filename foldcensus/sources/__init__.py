"""Readers that load tables, folders, archives and text formats into DataFrames."""
