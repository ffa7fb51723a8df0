"""Lookup tables: mapping between names and ids, member inserts, audits and repairs."""
