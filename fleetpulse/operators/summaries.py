"""Fleet and vehicle summaries: counts, extremes, top-k and approximate quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.timefmt import truncate_ms
from fleetpulse.schema import REPORT_COLUMNS

# Relative error bound of the quantile sketches (1 / accuracy).
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01


def vehicle_delay_summary(reports: DataFrame) -> DataFrame:
    """Per vehicle: reports, first and last update, delayed reports and delay extremes/mean."""
    return reports.groupBy("id").agg(
        F.count(F.lit(1)).alias("reports"), F.min("lastupdate").alias("first_update"),
        F.max("lastupdate").alias("last_update"),
        F.count_if(F.col("delay") > F.lit(0.0)).alias("delayed"),
        F.min("delay").alias("min_delay"), F.max("delay").alias("max_delay"),
        F.avg("delay").alias("mean_delay"))


def fleet_activity_per_minute(reports: DataFrame) -> DataFrame:
    """Per minute: reports sent and distinct vehicles reporting (exact)."""
    per_vehicle = (reports.withColumn("minute", truncate_ms("lastupdate", "minute"))
                   .groupBy("minute", "id").agg(F.count(F.lit(1)).alias("_n")))
    return per_vehicle.groupBy("minute").agg(
        F.sum("_n").alias("reports"), F.count(F.lit(1)).alias("vehicles"))


def top_delayed_vehicles_hourly(reports: DataFrame, k: int = 10) -> DataFrame:
    """Per hour, the k vehicles with the largest delay (ties by id)."""
    per_vehicle = (reports.filter(F.col("delay").isNotNull())
                   .withColumn("hour", truncate_ms("lastupdate", "hour"))
                   .groupBy("hour", "id").agg(F.max("delay").alias("max_delay")))
    w = Window.partitionBy("hour").orderBy(F.col("max_delay").desc(), F.col("id").asc())
    return (per_vehicle.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= F.lit(k))
            .select("hour", "rank", "id", "max_delay"))


def quantiles(df: DataFrame, keys: list, value: str, qs: list[float], names: list[str],
              count_name: str) -> DataFrame:
    """Per group: exact count and approximate quantiles (values that occur in the group)."""
    pct = F.percentile_approx(value, qs, QUANTILE_ACCURACY)
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), pct.alias("_q"))
    return out.select(*[c for c in out.columns if c != "_q"],
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def delay_quantiles_by_line(reports: DataFrame) -> DataFrame:
    """Per line and hour: median, 90th and 99th percentile delay."""
    df = (reports.filter(F.col("lineid").isNotNull() & F.col("delay").isNotNull())
          .withColumn("hour", truncate_ms("lastupdate", "hour")))
    return quantiles(df, ["lineid", "hour"], "delay", [0.5, 0.9, 0.99],
                     ["p50", "p90", "p99"], "reports")


def gap_quantiles(gaps: DataFrame) -> DataFrame:
    """Per vehicle type and hour of the later report: median and 95th percentile gap."""
    df = gaps.withColumn("hour", truncate_ms("lastupdate", "hour"))
    return quantiles(df, ["vtype", "hour"], "gap_ms", [0.5, 0.95], ["p50_ms", "p95_ms"], "gaps")


def vehicles_per_area_hourly(inside: DataFrame) -> DataFrame:
    """Per area and hour: exact inside reports and an estimate of distinct vehicles."""
    return (inside.withColumn("hour", truncate_ms("lastupdate", "hour"))
            .groupBy("area_id", "hour")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.approx_count_distinct("id", DISTINCT_RSD).cast("double").alias("vehicles_est")))


def area_delay_extremes(inside: DataFrame) -> DataFrame:
    """Per area and hour: count, min and max of positive delays inside."""
    return (inside.filter(F.col("delay").isNotNull() & (F.col("delay") > F.lit(0.0)))
            .withColumn("hour", truncate_ms("lastupdate", "hour"))
            .groupBy("area_id", "hour")
            .agg(F.count(F.lit(1)).alias("elements_len"), F.min("delay").alias("min_delay"),
                 F.max("delay").alias("max_delay")))


def daily_lines(reports: DataFrame) -> DataFrame:
    """Per UTC day and line: vehicles, reports and delays, beside the mean delay of the day before.

    ``reports`` may repeat; equal reports count once.
    """
    day = F.to_date(F.timestamp_millis("lastupdate")).alias("service_date")
    known = reports.dropna(subset=["lineid", "delay"]).select(*REPORT_COLUMNS).distinct()
    per_vehicle = known.groupBy(day, "lineid", "id").agg(
        F.count(F.lit(1)).alias("reports"), F.count_if(F.col("delay") > 0).alias("delayed"), F.sum("delay").alias("delay"))
    per_line = per_vehicle.groupBy("service_date", "lineid").agg(
        F.count(F.lit(1)).alias("vehicles"), F.sum("reports").alias("reports"), F.sum("delayed").alias("delayed"),
        (F.sum("delay") / F.sum("reports")).alias("mean_delay"))
    earlier = Window.partitionBy("lineid").orderBy("service_date")
    day_before = F.lag("service_date").over(earlier) == F.date_sub("service_date", 1)
    return per_line.withColumn("previous_mean_delay", F.when(day_before, F.lag("mean_delay").over(earlier)))
