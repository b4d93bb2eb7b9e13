"""Keep the report archive and a per-vehicle state table in step with the feed.

Both are insert/upsert jobs that can be rerun safely: the archive only gains
reports it does not hold yet (compared on all 17 report columns, nulls equal),
and the state table only ever moves a vehicle forward in event order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.schema import REPORT_COLUMNS
from fleetpulse.session import materialize


def first_landings(reports: DataFrame) -> DataFrame:
    """Collapse identical reports to their earliest landing (landed_at, then line_id).

    Returns line_id, file_name, landed_at, the 17 columns and ``copies``.
    """
    earliest = F.min(F.struct("landed_at", "line_id", "file_name")).alias("_first")
    grouped = reports.groupBy(*REPORT_COLUMNS).agg(earliest, F.count(F.lit(1)).alias("copies"))
    return grouped.select(
        F.col("_first.line_id").alias("line_id"), F.col("_first.file_name").alias("file_name"),
        F.col("_first.landed_at").alias("landed_at"), *REPORT_COLUMNS,
        F.col("copies").cast("int").alias("copies"))


def new_archive_rows(archive: DataFrame, feed_reports: DataFrame) -> DataFrame:
    """Feed reports (with landing columns) that the archive does not hold yet, as archive rows.

    Among repeats in the feed only the earliest landing is kept; received_at is
    the landing time.
    """
    landed = feed_reports.select(*REPORT_COLUMNS, F.col("landed_at").alias("received_at"), F.lit(False).alias("held"))
    held = archive.select(*REPORT_COLUMNS, F.lit(None).cast("timestamp").alias("received_at"), F.lit(True).alias("held"))
    # Equal reports meet in one group, from the archive and the feed alike, so each is shuffled once.
    reports = landed.unionByName(held).groupBy(*REPORT_COLUMNS).agg(F.min("received_at").alias("received_at"), F.max("held").alias("held"))
    return reports.filter(~F.col("held")).drop("held")


def merge_into_archive(spark, archive_path: str, feed_reports: DataFrame) -> int:
    """Append the feed's new reports to the archive table at ``archive_path``.

    Insert-only and idempotent: rerunning with the same feed appends nothing.
    Returns the number of rows appended.
    """
    archive = spark.read.parquet(archive_path)
    bounds = feed_reports.agg(F.min("lastupdate"), F.max("lastupdate")).first()
    if bounds[0] is None:
        return 0
    # Only archive rows inside the feed's event-time range can equal a feed report;
    # the range reaches the scan, so a large archive is pruned rather than shuffled.
    held = archive.filter(F.col("lastupdate").between(bounds[0], bounds[1]))
    fresh = new_archive_rows(held, feed_reports).select(*archive.columns)
    staged = materialize(fresh, "archive-additions")
    added = staged.count()
    if added:
        staged.write.mode("append").parquet(archive_path)
    return added


STATE_COLUMNS = ["id", "vtype", "lat", "lng", "delay", "laststopid", "finalstopid", "isinactive",
                 "lastupdate", "globalid", "received_at", "source"]
SOURCE_RANK = {"archive": 0, "feed": 1}


def state_candidates(reports: DataFrame, source: str) -> DataFrame:
    """Reports shaped for the state table, with the keys that decide which is newest."""
    line_id = F.col("line_id") if "line_id" in reports.columns else F.lit(None).cast("long")
    return reports.select(
        *[c for c in STATE_COLUMNS if c != "source"], F.lit(source).alias("source"),
        F.lit(SOURCE_RANK[source]).alias("_source_rank"), line_id.alias("_line_id"))


def upsert_latest_state(state: DataFrame, updates: DataFrame) -> DataFrame:
    """The state after merging ``updates``: per vehicle, the newest report wins.

    Newest is decided by lastupdate, globalid, delay (nulls first), then archive
    before feed, then received_at, then line_id, so the result does not depend on
    the order in which rows arrive.  Both inputs carry ``_source_rank`` and ``_line_id``.
    """
    rows = state.unionByName(updates)
    order = F.struct("lastupdate", "globalid", "delay", "_source_rank", "received_at", "_line_id")
    payload = F.struct(*STATE_COLUMNS, "_source_rank", "_line_id")
    latest = rows.groupBy("id").agg(F.max_by(payload, order).alias("_s"))
    return latest.select("_s.*")
