"""Readers for input tables, data folders, ZIP archives and election CSV files."""
