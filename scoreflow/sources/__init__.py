"""Readers: landed tables, text and CSV files, binary objects and streams."""
