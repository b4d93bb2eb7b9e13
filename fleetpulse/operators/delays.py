"""Task 3: delay changes between consecutive reports of a vehicle, and their ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.filters import improving_only
from fleetpulse.operators.ranking import global_row_number, rank_within
from fleetpulse.operators.sequence import add_lags, sequence
from fleetpulse.schema import SEQUENCE_ORDER

CHANGE_COLUMNS = ["id", "seq", "lastupdate", "previous_delay", "current_delay", "improvement"]
BUCKET_MS = 10_000


def delay_changes(reports: DataFrame, holdback: int = 0, order: list[str] = SEQUENCE_ORDER,
                  max_key_rows: int | None = None) -> DataFrame:
    """For each vehicle, the delay change between every pair of consecutive reports.

    Reports without a delay are skipped.  ``improvement = previous - current`` is
    stamped with the later report.  ``holdback`` withholds the last ``holdback``
    pairs of every vehicle: with 2 only the pairs a four-report buffer is sure to
    have evaluated remain.
    """
    withdelay = reports.filter(F.col("delay").isNotNull() & F.col("id").isNotNull())
    s = sequence(withdelay, "id", order, max_key_rows=max_key_rows, with_count=holdback > 0)
    s = add_lags(s, {"delay": 1})
    out = s.finish().filter(F.col("seq") >= 2)
    if holdback > 0:
        out = out.filter(F.col("seq") <= F.col("n") - F.lit(holdback))
    return out.select(
        "id", "seq", "lastupdate", F.col("delay_lag1").alias("previous_delay"),
        F.col("delay").alias("current_delay"),
        (F.col("delay_lag1") - F.col("delay")).alias("improvement"))


def improving_changes(reports: DataFrame, holdback: int = 0, **kw) -> DataFrame:
    """Every consecutive-report delay reduction (improvement > 0)."""
    return improving_only(delay_changes(reports, holdback=holdback, **kw))


def latest_improvements(reports: DataFrame, **kw) -> DataFrame:
    """Vehicles whose last report reduced their delay, ranked largest reduction first."""
    withdelay = reports.filter(F.col("delay").isNotNull() & F.col("id").isNotNull())
    s = sequence(withdelay, "id", SEQUENCE_ORDER, with_count=True, **kw)
    s = add_lags(s, {"delay": 1})
    last = (s.finish().filter((F.col("seq") == F.col("n")) & (F.col("seq") >= 2))
            .select("id", "lastupdate", F.col("delay_lag1").alias("previous_delay"),
                    F.col("delay").alias("current_delay"),
                    (F.col("delay_lag1") - F.col("delay")).alias("improvement")))
    ranked = global_row_number(improving_only(last), [F.col("improvement").desc(), F.col("id").asc()], "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def with_bucket(changes: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Add ``bucket_start``: the epoch-aligned bucket holding the change's lastupdate."""
    start = F.col("lastupdate") - F.pmod(F.col("lastupdate"), F.lit(bucket_ms))
    return changes.withColumn("bucket_start", F.timestamp_millis(start))


def rank_improvements(changes: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Order reductions within each event-time bucket: largest first, then id, then seq."""
    bucketed = with_bucket(changes, bucket_ms)
    return rank_within(bucketed, "bucket_start",
                       [F.col("improvement").desc(), F.col("id").asc(), F.col("seq").asc()])
