"""Declarative load definitions: table schemas, column rules, feeds and runs."""
