"""Readers: named tables, landing folders, the catalog and JSON Lines."""
