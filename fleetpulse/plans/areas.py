"""Jobs matching archive reports against the table of query areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import areas as area_ops
from fleetpulse.operators import summaries
from fleetpulse.operators.filters import active_only
from fleetpulse.session import use_utc
from fleetpulse.sources.tables import read_areas, read_positions


def _inside(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    reports = active_only(read_positions(spark, data_dir)).select(
        "id", "lat", "lng", "delay", "lastupdate")
    return area_ops.reports_in_areas(reports, read_areas(spark, data_dir))


def area_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area: active reports inside and distinct vehicles among them."""
    return area_ops.area_report_counts(_inside(spark, data_dir), read_areas(spark, data_dir))


def area_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and vehicle: first and last report inside and how many."""
    return area_ops.area_visits(_inside(spark, data_dir))


def area_delay_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and hour: count and extremes of positive delays inside."""
    return summaries.area_delay_extremes(_inside(spark, data_dir))


def approx_vehicles_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and hour: inside reports and estimated distinct vehicles."""
    return summaries.vehicles_per_area_hourly(_inside(spark, data_dir))
