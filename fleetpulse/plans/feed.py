"""Jobs over the landed feed (the ``feed_lines`` table): decoding, quarantine, health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions import decode, fields
from fleetpulse.functions.activity import is_active
from fleetpulse.operators import archive as archive_ops
from fleetpulse.operators import cadence, disorder
from fleetpulse.operators.filters import task_field_rejects as field_rejects
from fleetpulse.schema import REPORT_COLUMNS
from fleetpulse.session import materialize, new_run_dir, use_utc
from fleetpulse.sources.tables import read_feed_lines, read_positions


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return decode.decode_lines(read_feed_lines(spark, data_dir))


def _timed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable reports with id and event time, keeping the landing columns."""
    return decode.decodable(_decoded(spark, data_dir)).filter(
        F.col("id").isNotNull() & F.col("lastupdate").isNotNull())


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line as text with its file and landing time, unchanged."""
    use_utc(spark)
    return read_feed_lines(spark, data_dir).select(
        "line_id", "file_name", "line_no", "landed_at", "value")


def parse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decodable line as the flat 17-column typed report row."""
    use_utc(spark)
    return decode.parse_reports(read_feed_lines(spark, data_dir))


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot serve as reports, each with its first reason."""
    return decode.rejected_lines(_decoded(spark, data_dir))


def active_feed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned feed all tasks start from: decoded, id/time/activity present, active."""
    ok = _decoded(spark, data_dir).filter(F.col("outcome") == decode.OK)
    return ok.filter(is_active("isinactive")).select("line_id", *REPORT_COLUMNS)


def unique_feed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that landed more than once collapsed to their first landing."""
    return archive_ops.first_landings(_timed_reports(spark, data_dir))


def feed_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly count of landed lines per validation outcome."""
    return (_decoded(spark, data_dir)
            .groupBy(F.date_trunc("hour", "landed_at").alias("hour"), "outcome")
            .agg(F.count(F.lit(1)).alias("lines")))


def task_field_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task, cleaned reports lacking a field the task needs, written as a quarantine table."""
    path = f"{new_run_dir(spark, 'task_field_rejects')}/quarantine"
    field_rejects(active_feed_reports(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def out_of_order_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports that landed after a newer report of the same vehicle."""
    # Materialized so that the feed is parsed once for the key count and the ordering.
    reports = materialize(_timed_reports(spark, data_dir).select(
        "line_id", "id", "lastupdate", "landed_at"), "timed-reports")
    return disorder.out_of_order_reports(reports)


def late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports the streams' 20-second disorder bound drops, and how late each was."""
    reports = decode.decodable(_decoded(spark, data_dir)).filter(F.col("lastupdate").isNotNull())
    reports = materialize(reports.select("line_id", "id", "lastupdate", "landed_at"),
                          "timed-reports")
    return disorder.late_reports(reports)


def feed_latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate landing-latency percentiles per event hour."""
    return disorder.latency_profile(_timed_reports(spark, data_dir))


def two_day_gap_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task 5 over the archive and the day's feed together, across midnight."""
    use_utc(spark)
    archive = read_positions(spark, data_dir).select(*REPORT_COLUMNS)
    feed = _decoded(spark, data_dir).filter(F.col("outcome") == decode.OK).select(*REPORT_COLUMNS)
    reports = archive.unionByName(feed).filter(
        F.col("id").isNotNull() & F.col("lastupdate").isNotNull() & is_active("isinactive"))
    # Materialized so that the feed is parsed once for the key count and the ordering.
    reports = materialize(reports.select("id", "lastupdate", "globalid", "delay"), "two-day")
    return cadence.gap_extremes(reports).drop("span_start")


def archive_feed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the day's feed into a copy of the archive, adding only reports not held yet.

    The archive copy is written under the job's run folder; the merge appends the
    new reports to it and the merged table is returned.  Merging again adds nothing.
    """
    use_utc(spark)
    run = new_run_dir(spark, "archive_feed_reports")
    archive_path = f"{run}/archive"
    read_positions(spark, data_dir).write.parquet(archive_path)
    archive_ops.merge_into_archive(spark, archive_path, _timed_reports(spark, data_dir))
    return spark.read.parquet(archive_path)


def latest_vehicle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle, its newest report across the archive and the day's feed.

    The state table is built from the archive, then the feed is upserted into it;
    the table is written under the job's run folder and returned.
    """
    use_utc(spark)
    run = new_run_dir(spark, "latest_vehicle_state")
    archive = read_positions(spark, data_dir)
    state = archive_ops.upsert_latest_state(
        archive_ops.state_candidates(archive.limit(0), "archive"),
        archive_ops.state_candidates(archive, "archive"))
    state.write.parquet(f"{run}/state-0")
    feed = _timed_reports(spark, data_dir).withColumn("received_at", F.col("landed_at"))
    current = spark.read.parquet(f"{run}/state-0")
    merged = archive_ops.upsert_latest_state(current, archive_ops.state_candidates(feed, "feed"))
    merged.write.parquet(f"{run}/state-1")
    return spark.read.parquet(f"{run}/state-1").select(*archive_ops.STATE_COLUMNS)


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which JSON fields the messages carry, with which types and since when, to notice changes of the feed."""
    use_utc(spark)
    return fields.field_profile(read_feed_lines(spark, data_dir))
