"""Recruiting reports and exports from the application table, across all its source systems."""
