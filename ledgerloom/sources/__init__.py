"""Readers for the input tables and for incoming workbook and CSV files."""
