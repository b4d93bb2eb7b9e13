"""Row filters of the five tasks (stateless, no shuffle)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.activity import is_active

# Fields each task needs present; a report lacking one is set aside for that task.
TASK_REQUIRED_FIELDS = {
    1: ["lat", "lng"],
    2: ["vtype", "laststopid", "finalstopid"],
    3: ["delay"],
    4: ["delay"],
    5: [],
}

TROLLEYBUS = 2


def active_only(reports: DataFrame) -> DataFrame:
    """Reports of active vehicles: isinactive present and not 'true' in any case."""
    return reports.filter(is_active("isinactive"))


def usable_reports(reports: DataFrame) -> DataFrame:
    """Active reports with the fields every task needs: id and event time."""
    return active_only(reports).filter(F.col("id").isNotNull() & F.col("lastupdate").isNotNull())


def in_bounding_box(reports: DataFrame, lat_min: float, lat_max: float, lng_min: float,
                    lng_max: float) -> DataFrame:
    """Task 1: reports inside the rectangle, all edges inclusive.

    Compared as doubles; no antimeridian wrap, so inverted bounds match nothing,
    and a null bound matches nothing.
    """
    lat, lng = F.col("lat"), F.col("lng")
    bounds = [F.lit(b).cast("double") for b in (lat_min, lat_max, lng_min, lng_max)]
    cond = ((lat >= bounds[0]) & (lat <= bounds[1]) & (lng >= bounds[2]) & (lng <= bounds[3]))
    # A null coordinate or bound makes the condition null, which the filter drops.
    return reports.filter(cond)


def at_final_stop(reports: DataFrame, vtype: int = TROLLEYBUS) -> DataFrame:
    """Task 2: reports of the vehicle type whose last stop is the trip's final stop."""
    return reports.filter((F.col("vtype") == F.lit(vtype))
                          & (F.col("laststopid") == F.col("finalstopid")))


def delayed_only(reports: DataFrame) -> DataFrame:
    """Reports behind schedule: delay strictly positive (the input of task 4)."""
    return reports.filter(F.col("delay").isNotNull() & (F.col("delay") > F.lit(0.0)))


def improving_only(changes: DataFrame) -> DataFrame:
    """Delay changes that are reductions, strictly."""
    return changes.filter(F.col("improvement") > F.lit(0.0))


def missing_fields(task: int):
    """A string column listing the task's required fields that are null ('' when none)."""
    fields = TASK_REQUIRED_FIELDS[task]
    if not fields:
        return F.lit("")
    return F.concat_ws(",", *[F.when(F.col(f).isNull(), F.lit(f)) for f in fields])


def task_field_rejects(active_reports: DataFrame) -> DataFrame:
    """Per task, the active reports lacking a field the task needs, instead of aborting.

    One row per (line, task) with the null fields listed in the task's order.
    """
    tasks = F.array(*[F.struct(F.lit(task).alias("task"), missing_fields(task).alias("missing"))
                      for task, fields in TASK_REQUIRED_FIELDS.items() if fields])
    lacking = F.filter(tasks, lambda task: task["missing"] != "")
    return active_reports.select("line_id", "id", F.explode(lacking).alias("_lack")).select(
        "line_id", "_lack.task", "id", "_lack.missing")


def validated(reports: DataFrame, task: int, strict: bool = False) -> DataFrame:
    """Reports usable by ``task``: the ones with every field the task needs.

    By default a report lacking a field is simply left out (``task_field_rejects``
    lists it).  With ``strict`` the job fails on the first such report instead,
    naming the missing fields.
    """
    missing = missing_fields(task)
    if strict:
        check = F.when(missing != "", F.raise_error(
            F.concat(F.lit(f"task {task}: report lacks "), missing)))
        return reports.filter(check.isNull())
    return reports.filter(missing == "")
