"""Task 1 for many rectangles: match reports against a table of query areas.

An area holds a report when lat_min <= lat <= lat_max and lng_min <= lng <= lng_max
(doubles, edges inclusive); inverted boxes and boxes with a null bound hold
nothing and are dropped up front.  Areas are listed under grid cells about as
large as themselves, so each covers four cells or so, whatever its size.  A report
has one cell per cell size in use, and the two are equi-joined on cell and size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cells measure 2**level degrees. Smaller areas use the smallest cells; coordinates beyond the
# farthest cell count as lying in it.
SMALLEST_LEVEL = -10
FARTHEST_DEGREES = 512.0

CELL = ["_level", "_cy", "_cx"]


def valid_areas(areas: DataFrame) -> DataFrame:
    """Areas that can hold a report: all bounds present and not inverted."""
    b = [F.col(c) for c in ("lat_min", "lat_max", "lng_min", "lng_max")]
    return areas.filter(b[0].isNotNull() & b[1].isNotNull() & b[2].isNotNull()
                        & b[3].isNotNull() & (b[0] <= b[1]) & (b[2] <= b[3]))


def _inside():
    return ((F.col("lat") >= F.col("lat_min")) & (F.col("lat") <= F.col("lat_max"))
            & (F.col("lng") >= F.col("lng_min")) & (F.col("lng") <= F.col("lng_max")))


def _near(degrees: str) -> Column:
    """A coordinate moved into the grid; the order of coordinates stays."""
    return F.greatest(F.least(F.col(degrees), F.lit(FARTHEST_DEGREES)), F.lit(-FARTHEST_DEGREES))


def _cell(degrees: str, level: Column) -> Column:
    return F.floor(_near(degrees) / F.pow(F.lit(2.0), level))


def _cells_of_areas(areas: DataFrame) -> DataFrame:
    """Each area once per cell it touches, in cells as large as its longer side."""
    side = F.greatest(_near("lat_max") - _near("lat_min"), _near("lng_max") - _near("lng_min"),
                      F.lit(2.0 ** SMALLEST_LEVEL))
    level = F.col("_level")
    return (areas.withColumn("_level", F.ceil(F.log2(side)).cast("int"))
            .withColumn("_cy", F.explode(F.sequence(_cell("lat_min", level), _cell("lat_max", level))))
            .withColumn("_cx", F.explode(F.sequence(_cell("lng_min", level), _cell("lng_max", level)))))


def reports_in_areas(reports: DataFrame, areas: DataFrame) -> DataFrame:
    """One row per (report, area holding it): the report's columns plus the area's."""
    cells = _cells_of_areas(valid_areas(areas))
    # The grid has 21 levels at most.
    levels = [row["_level"] for row in cells.select("_level").distinct().collect()]
    located = reports.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    level = F.col("_level")
    keyed = (located.withColumn("_level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")))
             .withColumn("_cy", _cell("lat", level)).withColumn("_cx", _cell("lng", level)))
    return keyed.join(cells, CELL, "inner").filter(_inside()).drop(*CELL)


def area_report_counts(inside: DataFrame, areas: DataFrame) -> DataFrame:
    """Per area (all of them): inside reports and distinct vehicles; 0 and 0 when empty."""
    per_vehicle = inside.groupBy("area_id", "id").agg(F.count(F.lit(1)).alias("_n"))
    per_area = per_vehicle.groupBy("area_id").agg(
        F.sum("_n").alias("reports"), F.count(F.lit(1)).alias("vehicles"))
    return (areas.select("area_id", "name").join(per_area, "area_id", "left")
            .select("area_id", "name", F.coalesce("reports", F.lit(0)).cast("long").alias("reports"),
                    F.coalesce("vehicles", F.lit(0)).cast("long").alias("vehicles")))


def area_visits(inside: DataFrame) -> DataFrame:
    """Per (area, vehicle) seen inside: first and last report time and how many reports."""
    return inside.groupBy("area_id", "id").agg(
        F.min("lastupdate").alias("first_seen"), F.max("lastupdate").alias("last_seen"),
        F.count(F.lit(1)).alias("reports"))
