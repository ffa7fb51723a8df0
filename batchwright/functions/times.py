"""Arithmetic on TIMESTAMP_NTZ values, where every day has 24 hours."""


def micros_between(start: str, end: str) -> str:
    """Compute the elapsed microseconds from ``start`` to ``end``."""
    seconds = f"CAST(CAST({end} - {start} AS INTERVAL SECOND) AS decimal(20,6))"
    return f"CAST({seconds} * 1000000 AS bigint)"


def hour_start(ts: str) -> str:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which uses the session time zone."""
    return (
        f"CAST(CAST({ts} AS date) AS timestamp_ntz) + make_dt_interval(0, hour({ts}))"
    )
