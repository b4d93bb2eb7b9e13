"""Parquet tables of a data folder: feed_lines, positions, areas, events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; the scan prunes columns and pushes filters."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed feed as one row per text line: line_id, file_name, line_no, landed_at, value."""
    return read_table(spark, data_dir, "feed_lines")


def read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive of decoded reports (17 report columns plus received_at)."""
    return read_table(spark, data_dir, "positions")


def read_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query rectangles: area_id, name, lat_min, lat_max, lng_min, lng_max."""
    return read_table(spark, data_dir, "areas")
