"""Distributed ranking: a global row number without funnelling rows into one task.

Rows are range-partitioned by the order and sorted within partitions; each row
gets its position in its partition, and partitions get offsets from a summary
with one row per partition.  The sorted frame is written to the shared
checkpoint folder and read back, so that both passes see the same rows and ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.session import materialize

_POS_BITS = 33


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """Add ``name`` (long): 1-based position of each row in ``order`` over the whole frame."""
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = materialize(ranged, "ranked")
    mid = F.col("_mid")
    ranged = (ranged.withColumn("_pid", F.shiftright(mid, _POS_BITS))
              .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))))
    # One row per partition: bounded by the partition count, so it can be broadcast.
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_c").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    out = ranged.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
    return out.withColumn(name, F.col("_off") + F.col("_pos") + 1).drop(
        "_pid", "_pos", "_off", "_mid")


def rank_within(df: DataFrame, group: str, order: list[Column], name: str = "rank") -> DataFrame:
    """1-based position within each ``group`` value, ties broken by ``order`` (no gaps).

    Computed from one global row number, so a crowded group is still spread over
    many tasks.  The per-group summary has one row per group value.
    """
    numbered = global_row_number(df, [F.col(group).asc_nulls_first()] + order, "_g")
    first = numbered.groupBy(group).agg(F.min("_g").alias("_first"))
    out = numbered.join(first, group)
    return out.withColumn(name, (F.col("_g") - F.col("_first") + 1).cast("int")).drop("_g", "_first")
