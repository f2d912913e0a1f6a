"""Readers for feeds and delivered files, and writers for tables, exports and databases."""
