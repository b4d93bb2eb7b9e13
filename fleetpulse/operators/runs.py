"""Runs of consecutive reports: arrivals at the final stop and trips.

A run is a maximal stretch of a vehicle's reports, in event order, that share a
property.  Run starts are found by comparing each report with the previous one;
a running count of starts numbers the runs, and a plain aggregate summarises
each run, so no vehicle's reports are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.sequence import add_lags, add_running, sequence
from fleetpulse.schema import SEQUENCE_ORDER
from fleetpulse.session import materialize


def final_stop_arrivals(reports: DataFrame, **kw) -> DataFrame:
    """One row per arrival: a run of reports at the final stop with the same final stop.

    Any report not at the stop (or at another final stop) ends the run.  Reports
    are those of one vehicle type, already filtered by the caller.
    """
    at_stop = F.coalesce(F.col("laststopid") == F.col("finalstopid"), F.lit(False))
    df = reports.withColumn("_at", at_stop)
    s = add_lags(sequence(df, "id", SEQUENCE_ORDER, **kw), {"_at": 1, "finalstopid": 1})
    starts = F.col("_at") & (F.col("_at_lag1").isNull() | ~F.col("_at_lag1")
                             | ~F.col("finalstopid").eqNullSafe(F.col("finalstopid_lag1")))
    s = add_running(s, "_run", F.when(starts, 1).otherwise(0), "sum")
    return (s.finish().filter(F.col("_at"))
            .groupBy("id", "_run")
            .agg(F.first("finalstopid").alias("stop"), F.min("lastupdate").alias("arrived"),
                 F.max("lastupdate").alias("departed"), F.count(F.lit(1)).alias("reports"))
            .select("id", F.col("stop").cast("int"), "arrived", "departed", "reports"))


def trip_summary(reports: DataFrame, **kw) -> DataFrame:
    """Split each vehicle's reports into trips (runs of one final stop) and summarise each."""
    df = reports.filter(F.col("finalstopid").isNotNull())
    s = add_lags(sequence(df, "id", SEQUENCE_ORDER, **kw), {"finalstopid": 1})
    starts = F.col("finalstopid_lag1").isNull() | (F.col("finalstopid") != F.col("finalstopid_lag1"))
    s = add_running(s, "_trip", F.when(starts, 1).otherwise(0), "sum")
    reached = F.coalesce(F.col("laststopid") == F.col("finalstopid"), F.lit(False))
    return (s.finish()
            .groupBy("id", "_trip")
            .agg(F.min("lastupdate").alias("started"), F.max("lastupdate").alias("ended"),
                 F.first("finalstopid").alias("final_stop"), F.count(F.lit(1)).alias("reports"),
                 F.max_by("delay", "seq").alias("end_delay"), F.bool_or(reached).alias("reached"))
            .select("id", "started", "ended", F.col("final_stop").cast("int"), "reports",
                    "end_delay", "reached"))


def terminal_layovers(reports: DataFrame, key: tuple[str, ...] = ("id",), **kw) -> DataFrame:
    """One row per arrival at the final stop, with the time until the vehicle's next trip starts.

    The next trip starts with the report right after the arrival if that has another
    final stop.  If it has the same one, the vehicle drove on within its trip, and
    ``next_started`` and ``layover_ms`` are null, as they are when no report follows.
    Reports without a stop id are skipped and don't split a stay.  ``key`` names the
    columns whose reports form one sequence.
    """
    known = reports.filter(F.col("laststopid").isNotNull() & F.col("finalstopid").isNotNull())
    df = known.withColumn("_at", F.col("laststopid") == F.col("finalstopid"))
    s = add_lags(sequence(df, list(key), [*SEQUENCE_ORDER, "finalstopid", "laststopid"], **kw),
                 {"_at": 1, "finalstopid": 1})
    after_stay = F.coalesce("_at_lag1", F.lit(False))
    other_stop = F.col("finalstopid") != F.col("finalstopid_lag1")
    starts = F.col("_at") & (~after_stay | other_stop)
    s = add_running(s, "_run", F.when(starts, 1).otherwise(0), "sum")
    own = F.struct(F.col("_run").alias("run"), F.when(F.col("_at"), F.col("finalstopid")).alias("stop"),
                   F.when(F.col("_at"), F.col("lastupdate")).alias("at"), F.lit(None).cast("long").alias("next"))
    # the report after a stay ends the run before its own, if it has one
    ended = F.struct((F.col("_run") - F.when(starts, 1).otherwise(0)).alias("run"), F.lit(None).cast("int").alias("stop"),
                     F.lit(None).cast("long").alias("at"), F.when(after_stay & other_stop, F.col("lastupdate")).alias("next"))
    return (s.finish().select(*key, F.explode(F.array(own, ended)).alias("r"))
            .groupBy(*key, "r.run")
            .agg(F.max("r.stop").alias("stop"), F.min("r.at").alias("arrived"), F.max("r.at").alias("departed"),
                 F.max("r.next").alias("next_started"))
            .filter(F.col("arrived").isNotNull())
            .select(*key, F.col("stop").cast("int"), "arrived", "departed", "next_started",
                    (F.col("next_started") - F.col("arrived")).alias("layover_ms")))


def peak_occupancy(stays: DataFrame, **kw) -> DataFrame:
    """Per terminal and vehicle type: its stays, the most vehicles there at one instant, and when first.

    A stay lasts from ``arrived`` to ``next_started`` (``departed`` if null), ends included.
    A vehicle's stays that overlap or touch are joined first, so that it counts once.  Then
    arrivals add one vehicle and departures take one away, in order of time; at the same
    instant arrivals come first.
    """
    place = ["stop", "vtype"]
    spans = stays.select("id", *place, "arrived", F.coalesce("next_started", "departed").alias("until"))
    s = sequence(spans, ["id", *place], ["arrived", "until"], **kw)
    s = add_running(s, "_reached", F.col("until"), "max", include_current=False)
    apart = F.col("_reached").isNull() | (F.col("arrived") > F.col("_reached"))
    s = add_running(s, "_visit", F.when(apart, 1).otherwise(0), "sum")
    visits = materialize(s.finish().groupBy("id", *place, "_visit").agg(
        F.min("arrived").alias("arrived"), F.max("until").alias("until"), F.count(F.lit(1)).alias("stays")), "visits")
    steps = visits.select(*place, F.inline(F.array(
        F.struct(F.col("arrived").alias("at"), F.lit(1).alias("change"), F.col("stays").alias("stays")),
        F.struct(F.col("until").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("stays")))))
    steps = steps.withColumn("leaves", F.col("change") < 0)
    present = add_running(sequence(steps, place, ["at", "leaves"], **kw), "present", F.col("change"), "sum")
    peak = F.max(F.struct("present", (-F.col("at")).alias("before")))
    return (present.finish().groupBy(*place).agg(F.sum("stays").alias("stays"), peak.alias("peak"))
            .select(*place, "stays", F.col("peak.present").cast("long").alias("peak_vehicles"),
                    (-F.col("peak.before")).alias("peak_at")))


PASSAGE = ["lineid", "finalstopid", "laststopid"]


def stop_passages(reports: DataFrame, **kw) -> DataFrame:
    """The first report of each passage: a run of a vehicle's reports with the same line, final stop and last stop.

    Reports without one of these are skipped.
    """
    s = add_lags(sequence(reports.dropna(subset=PASSAGE), "id", [*SEQUENCE_ORDER, *PASSAGE], **kw), {c: 1 for c in PASSAGE})
    same = F.lit(True)
    for column in PASSAGE:
        same = same & F.col(column).eqNullSafe(F.col(f"{column}_lag1"))
    return s.finish().filter(~same).select("id", *PASSAGE, "lastupdate", "globalid", "delay")


def stop_headways(reports: DataFrame, **kw) -> DataFrame:
    """Per passage of a vehicle at a stop, the vehicle of the same line and direction before it and the time since.

    A passage happens when its first report was sent; see ``stop_passages``.
    """
    passages = materialize(stop_passages(reports, **kw).select(
        "lineid", "finalstopid", F.col("laststopid").alias("stop"), "id", F.col("lastupdate").alias("passed_at")), "passages")
    s = add_lags(sequence(passages, ["lineid", "finalstopid", "stop"], ["passed_at", "id"], **kw),
                 {"id": 1, "passed_at": 1})
    return s.finish().select("lineid", "finalstopid", "stop", "id", "passed_at", F.col("id_lag1").alias("previous_id"),
                             (F.col("passed_at") - F.col("passed_at_lag1")).alias("headway_ms"))


def section_delays(reports: DataFrame, **kw) -> DataFrame:
    """Per line, direction and pair of successive stops: how often it was driven, the mean delay gained and time taken.

    A section lies between two passages of a vehicle that follow each other directly on one trip, so
    none starts at the trip's final stop.  Reports without a delay are skipped.
    """
    passages = materialize(stop_passages(reports.dropna(subset=["delay"]), **kw), "passages")
    before = [*PASSAGE, "lastupdate", "delay"]
    s = add_lags(sequence(passages, "id", [*SEQUENCE_ORDER, *PASSAGE], **kw), {c: 1 for c in before})
    same_trip = ((F.col("lineid") == F.col("lineid_lag1")) & (F.col("finalstopid") == F.col("finalstopid_lag1"))
                 & (F.col("laststopid_lag1") != F.col("finalstopid")))
    return (s.finish().filter(same_trip)
            .groupBy("lineid", "finalstopid", F.col("laststopid_lag1").alias("from_stop"), F.col("laststopid").alias("to_stop"))
            .agg(F.count(F.lit(1)).alias("passes"), F.avg(F.col("delay") - F.col("delay_lag1")).alias("mean_gain"),
                 F.avg(F.col("lastupdate") - F.col("lastupdate_lag1")).alias("mean_ms")))
