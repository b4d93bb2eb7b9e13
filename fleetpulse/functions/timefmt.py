"""Event-time helpers: epoch milliseconds to timestamps and display text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DISPLAY_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds as a timestamp."""
    return F.timestamp_millis(_col(ms))


def timestamp_to_ms(ts: Column | str) -> Column:
    """Timestamp as whole epoch milliseconds, truncating microseconds."""
    return F.unix_millis(_col(ts))


def format_ms(ms: Column | str) -> Column:
    """Epoch milliseconds rendered to the second in the session zone (UTC in jobs)."""
    return F.date_format(ms_to_timestamp(ms), DISPLAY_FORMAT)


def format_timestamp(ts: Column | str) -> Column:
    return F.date_format(_col(ts), DISPLAY_FORMAT)


def truncate_ms(ms: Column | str, unit: str) -> Column:
    """Timestamp of the event time truncated to 'minute', 'hour', ... in the session zone."""
    return F.date_trunc(unit, ms_to_timestamp(ms))


def floor_ms(ms: Column | str, step_ms: int) -> Column:
    """Start (epoch ms) of the epoch-aligned bucket of ``step_ms`` holding ``ms``."""
    c = _col(ms)
    return c - F.pmod(c, F.lit(step_ms))
