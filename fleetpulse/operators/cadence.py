"""Task 5 and reporting cadence: gaps between a vehicle's consecutive reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.sequence import add_lags, sequence
from fleetpulse.schema import SEQUENCE_ORDER

HISTORY = 10


def report_gaps(reports: DataFrame, order: list[str] = SEQUENCE_ORDER, **kw) -> DataFrame:
    """Milliseconds between each pair of consecutive reports of a vehicle (equal times give 0)."""
    s = add_lags(sequence(reports, "id", order, **kw), {"lastupdate": 1})
    return (s.finish().filter(F.col("seq") >= 2)
            .withColumn("gap_ms", F.col("lastupdate") - F.col("lastupdate_lag1")))


def gap_extremes(reports: DataFrame, n: int = HISTORY, order: list[str] = SEQUENCE_ORDER,
                 **kw) -> DataFrame:
    """From each vehicle's n-th report on, min and max of the n-1 gaps among its last n reports.

    ``span_start`` is the oldest of the n times, ``datetime_from`` the second
    oldest (the label task 5 prints) and ``datetime_to`` the newest.
    """
    s = add_lags(sequence(reports, "id", order, **kw), {"lastupdate": n - 1})
    df = s.finish().filter(F.col("seq") >= n)
    # times[0] is the oldest of the n reports, times[n-1] the current one.
    times = [F.col(f"lastupdate_lag{k}") for k in range(n - 1, 0, -1)] + [F.col("lastupdate")]
    gaps = [times[i] - times[i - 1] for i in range(1, n)]
    return df.select(
        "id", "seq", times[0].alias("span_start"), times[1].alias("datetime_from"),
        F.col("lastupdate").alias("datetime_to"),
        F.least(*gaps).alias("min_interval"), F.greatest(*gaps).alias("max_interval"))


def vehicle_gap_summary(gaps: DataFrame) -> DataFrame:
    """Per vehicle: count, min, max and mean of its report gaps."""
    return gaps.groupBy("id").agg(
        F.count(F.lit(1)).alias("gaps"), F.min("gap_ms").alias("min_gap_ms"),
        F.max("gap_ms").alias("max_gap_ms"), F.avg("gap_ms").alias("mean_gap_ms"))


def silent_periods(gaps: DataFrame, limit_ms: int = 180_000) -> DataFrame:
    """Gaps longer than ``limit_ms``: when the vehicle went quiet and when it came back."""
    return gaps.filter(F.col("gap_ms") > F.lit(limit_ms)).select(
        "id", F.col("lastupdate_lag1").alias("silent_from"),
        F.col("lastupdate").alias("silent_to"), F.col("gap_ms").alias("silence_ms"))
