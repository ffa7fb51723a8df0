"""Synthetic test tables, a row-by-row reference implementation of the loads, and assertion helpers."""
