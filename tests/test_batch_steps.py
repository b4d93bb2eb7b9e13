"""Single steps of the live jobs: judging a batch, following vehicles from batch to batch, landing a stored feed."""

import pytest
from pyspark.sql import functions as F

from fleetpulse.functions import decode
from fleetpulse.operators.archive import new_archive_rows
from fleetpulse.operators.cadence import gap_extremes
from fleetpulse.operators.delays import improving_changes
from fleetpulse.streaming import occupancy


def made_up_lines(spark, n):
    """Feed lines made up for the test: event times that jump back and forth, every 50th line cut off."""
    message = F.format_string('{"attributes": {"id": "%d", "lastupdate": %d, "isinactive": "false", "delay": %d.0}}',
                              F.col("id") % 7, F.lit(1772400000000) + F.col("id") * 1000 + F.col("id") * 7919 % 60 * 1000, F.col("id") * 31 % 11)
    value = F.when(F.col("id") % 50 == 0, F.substring(message, 1, 40)).otherwise(message)
    return spark.range(n).select(F.col("id").alias("line_id"), F.lit("a.json").alias("file_name"), F.lit(1).alias("line_no"),
                                 F.timestamp_seconds(F.lit(1772400000) + F.col("id")).alias("landed_at"), value.alias("value"))


def test_vehicles_of_a_minute_share_state(spark):
    areas = spark.createDataFrame([(1, "a", 0.0, 1.0, 0.0, 1.0)], "area_id int, name string, lat_min double, lat_max double, lng_min double, lng_max double")
    cleaned = spark.range(600).select((F.col("id") % 200).cast("string").alias("id"), F.lit(0.5).alias("lat"), F.lit(0.5).alias("lng"),
                                      F.lit(1772400000000).alias("lastupdate"), F.lit(False).alias("late"))
    rows = occupancy.occupancy_rows(cleaned, areas).collect()
    assert len(rows) <= 8
    assert (sum(r.vehicles for r in rows), sum(r.reports for r in rows)) == (200, 600)


def test_archive_merge_shuffles_reports_once(spark, capsys):
    reports = decode.decode_lines(made_up_lines(spark, 200)).filter(F.col("outcome") == decode.OK)
    fresh = new_archive_rows(reports.filter("line_id < 50"), reports.unionByName(reports))
    assert fresh.count() == reports.filter("line_id >= 50").count()
    fresh.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
