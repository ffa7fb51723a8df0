"""Structured Streaming versions of the loads and monitors.

Each job writes through warehouse commits and is idempotent, so replaying a micro-batch has no
effect. No job drops late-arriving rows.
"""
