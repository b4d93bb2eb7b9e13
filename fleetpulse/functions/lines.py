"""The five result line layouts, built with the JVM's format_string.

Times are shown as yyyy-MM-dd HH:mm:ss in the session zone.  Numbers are
rounded half up; a null value prints as 'null'.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpulse.functions.timefmt import format_ms, format_timestamp

# Line layouts of the five tasks, as printf patterns.
POSITION_LINE = ("id: %6s | vtype: %2d | ltype: %2d | lat: %.4f | lng: %.4f | bearing: %5.1f | "
                 "lineid: %4d | routeid: %5d | delay: %4.1f | lastupdate: %s | ")
FINAL_STOP_LINE = "id: %6s | laststopid: %5d | finalstopid: %5d | "
IMPROVEMENT_LINE = ("ID: %s | improvement: %.2f | previous Delay: %.2f | current Delay: %.2f | "
                    "lastupdate: %s")
DELAY_WINDOW_LINE = ("window start: %s | window end: %s | elements: %4d | min delay: %5.2f | "
                     "max delay: %5.2f | ")
GAP_LINE = "ID: %6s | From: %s | To: %s | Min Interval: %5.2fs | Max Interval: %5.2fs"


def _text(c: Column) -> Column:
    # Render a value for %s; a null shows as the word null.
    return F.coalesce(c.cast("string"), F.lit("null"))


def _fixed(col: str, spec: str) -> Column:
    """A number formatted by ``spec`` (e.g. '%4.1f'); a null prints as 'null' in the same width."""
    width = spec[1:spec.index(".")] if "." in spec else spec[1:-1]
    null_text = F.format_string(f"%{width}s", F.lit("null"))
    return F.when(F.col(col).isNull(), null_text).otherwise(F.format_string(spec, col))


def _as_text_pattern(pattern: str) -> str:
    """The pattern with its fixed-point conversions replaced by %s (pre-formatted by _fixed)."""
    return re.sub(r"%\d*\.\d+f", "%s", pattern)


def position_line() -> Column:
    """Task 1: a report inside the rectangle."""
    return F.format_string(
        _as_text_pattern(POSITION_LINE), "id", "vtype", "ltype", _fixed("lat", "%.4f"),
        _fixed("lng", "%.4f"), _fixed("bearing", "%5.1f"), "lineid", "routeid",
        _fixed("delay", "%4.1f"), _text(format_ms("lastupdate")))


def final_stop_line() -> Column:
    """Task 2: a trolleybus report at its final stop."""
    return F.format_string(FINAL_STOP_LINE, "id", "laststopid", "finalstopid")


def improvement_line() -> Column:
    """Task 3: a delay reduction between consecutive reports."""
    return F.format_string(IMPROVEMENT_LINE, "id", "improvement", "previous_delay",
                           "current_delay", _text(format_ms("lastupdate")))


def delay_window_line() -> Column:
    """Task 4: one sliding window's extremes."""
    return F.format_string(
        DELAY_WINDOW_LINE, _text(format_timestamp("window_start")),
        _text(format_timestamp("window_end")), "elements_len", "min_delay", "max_delay")


def gap_line() -> Column:
    """Task 5: the gap extremes over a vehicle's last reports, in seconds."""
    return F.format_string(GAP_LINE, "id", _text(format_ms("datetime_from")),
                           _text(format_ms("datetime_to")),
                           F.col("min_interval") / F.lit(1000.0),
                           F.col("max_interval") / F.lit(1000.0))
