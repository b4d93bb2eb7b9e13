"""Jobs over the archive of decoded reports (the ``positions`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators import cadence, delays, runs, summaries, windows
from fleetpulse.operators.filters import (active_only, at_final_stop, delayed_only,
                                          in_bounding_box)
from fleetpulse.session import materialize, use_utc
from fleetpulse.sources.tables import read_positions

# Default rectangle of task 1: the whole world, so every located report qualifies.
WORLD_BOX = (-180.0, 180.0, -180.0, 180.0)


def _active(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return active_only(read_positions(spark, data_dir))


def active_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive reports of active vehicles, all 18 columns, repeats kept."""
    return _active(spark, data_dir)


def area_positions(spark: SparkSession, data_dir: str, lat_min: float = WORLD_BOX[0],
                   lat_max: float = WORLD_BOX[1], lng_min: float = WORLD_BOX[2],
                   lng_max: float = WORLD_BOX[3]) -> DataFrame:
    """Task 1 on the archive: active reports inside the rectangle, edges included."""
    inside = in_bounding_box(_active(spark, data_dir), lat_min, lat_max, lng_min, lng_max)
    return inside.select("id", "vtype", "lat", "lng", "delay", "isinactive", "lastupdate",
                         "globalid", "received_at")


def final_stop_positions(spark: SparkSession, data_dir: str, vtype: int = 2) -> DataFrame:
    """Task 2 on the archive: active reports of the type at their trip's final stop."""
    return at_final_stop(_active(spark, data_dir), vtype).select(
        "id", "vtype", "laststopid", "finalstopid", "lastupdate", "received_at")


def delayed_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active reports behind schedule (delay > 0), the input of task 4."""
    return delayed_only(_active(spark, data_dir)).select(
        "id", "delay", "lastupdate", "globalid", "received_at")


def delay_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay change between every pair of consecutive active reports of a vehicle."""
    return delays.delay_changes(_active(spark, data_dir))


def delay_changes_holdback(spark: SparkSession, data_dir: str, holdback: int = 2) -> DataFrame:
    """Delay changes without each vehicle's last ``holdback`` pairs."""
    return delays.delay_changes(_active(spark, data_dir), holdback=holdback)


def improving_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task 3's core: every consecutive-report delay reduction."""
    return delays.improving_changes(_active(spark, data_dir))


def latest_improvements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task 3 as specified: vehicles whose last report reduced their delay, ranked."""
    return delays.latest_improvements(_active(spark, data_dir))


def ranked_improvements(spark: SparkSession, data_dir: str,
                        bucket_ms: int = delays.BUCKET_MS) -> DataFrame:
    """Delay reductions ranked within each 10-second event-time bucket."""
    ranked = delays.rank_improvements(delays.improving_changes(_active(spark, data_dir)), bucket_ms)
    return ranked.select("id", "seq", "lastupdate", "improvement", "bucket_start", "rank")


def report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Milliseconds between consecutive active reports of a vehicle."""
    return cadence.report_gaps(_active(spark, data_dir)).select("id", "seq", "lastupdate", "gap_ms")


def gap_extremes(spark: SparkSession, data_dir: str, n: int = cadence.HISTORY) -> DataFrame:
    """Task 5 on the archive: gap extremes over each vehicle's last n reports."""
    return cadence.gap_extremes(_active(spark, data_dir), n)


def delay_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task 4 on the archive: positive-delay extremes per 3-minute window sliding by 10 s."""
    return windows.sliding_extremes(delayed_only(_active(spark, data_dir)))


def line_delay_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task 4 per line: positive-delay extremes per line and sliding window."""
    reports = delayed_only(_active(spark, data_dir)).filter(F.col("lineid").isNotNull())
    return windows.sliding_extremes(reports, keys=["lineid"])


def vehicle_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle over the day: reports, first/last update, delayed count, delay stats."""
    return summaries.vehicle_delay_summary(_active(spark, data_dir))


def vehicle_gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: count, min, max and mean gap between consecutive active reports."""
    return cadence.vehicle_gap_summary(cadence.report_gaps(_active(spark, data_dir)))


def silent_periods(spark: SparkSession, data_dir: str, limit_ms: int = 180_000) -> DataFrame:
    """Stretches longer than ``limit_ms`` in which an active vehicle sent nothing."""
    return cadence.silent_periods(cadence.report_gaps(_active(spark, data_dir)), limit_ms)


def fleet_activity_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute: active reports and distinct active vehicles."""
    return summaries.fleet_activity_per_minute(_active(spark, data_dir))


def top_delayed_vehicles_hourly(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per hour, the k active vehicles with the largest delay."""
    return summaries.top_delayed_vehicles_hourly(_active(spark, data_dir), k)


def final_stop_arrivals(spark: SparkSession, data_dir: str, vtype: int = 2) -> DataFrame:
    """One row per arrival of a vehicle of the type at its final stop."""
    reports = _active(spark, data_dir).filter(F.col("vtype") == F.lit(vtype))
    return runs.final_stop_arrivals(reports)


def terminal_layovers(spark: SparkSession, data_dir: str, vtype: int = 2) -> DataFrame:
    """How long vehicles of the type stay at their final stop before the next trip, to size terminals."""
    return runs.terminal_layovers(_active(spark, data_dir).filter(F.col("vtype") == F.lit(vtype)))


def terminal_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per terminal and vehicle type, the most vehicles standing there at once, to size terminals."""
    reports = _active(spark, data_dir).filter(F.col("vtype").isNotNull())
    stays = runs.terminal_layovers(reports, key=("id", "vtype"))
    return runs.peak_occupancy(materialize(stays, "terminal-stays"))


def stop_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time between successive vehicles of a line at each stop, to find bunching and gaps in service."""
    return runs.stop_headways(_active(spark, data_dir))


def line_section_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where lines lose time: delay gained and time taken between successive stops, per line and direction."""
    return runs.section_delays(_active(spark, data_dir))


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's trips (runs of one final stop) with span, end delay and arrival flag."""
    return runs.trip_summary(_active(spark, data_dir))


def approx_active_vehicles_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active vehicles per 3-minute window sliding by 10 s."""
    return windows.sliding_distinct_estimate(_active(spark, data_dir))


def approx_delay_quantiles_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 delay per line and hour."""
    return summaries.delay_quantiles_by_line(_active(spark, data_dir))


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and p95 report gap per vehicle type and hour."""
    return summaries.gap_quantiles(cadence.report_gaps(_active(spark, data_dir)))
