"""Ordered per-key sequences that stay distributed when one key is huge.

Per-vehicle work (delay changes, report gaps, arrival runs) needs each
vehicle's reports in event order.  A plain ``Window.partitionBy(id)`` sends a
whole vehicle to one task, and the feed has a placeholder vehicle that carries a
large share of all rows.  So the rows per key are counted first.  If a key
exceeds a limit, all rows are range-partitioned by key and order, which cuts
large keys into contiguous pieces wherever a partition ends.  Each (key, piece)
is ordered on its own; what a row needs from earlier pieces (its offset in the
key, the last few rows before the piece, running sums and maxima) is taken from
a small per-piece summary table and joined back.  When no key is hot the plan is
a single window per key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.session import HOT_KEY_ROWS_KEY, conf_int, materialize

# Rows per key above which keys are split into pieces.
DEFAULT_HOT_KEY_ROWS = 2_000_000

PART = "_part"
RN = "_rn"


def order_columns(order: list[str]) -> list[Column]:
    """Ascending, nulls first, as every sequence in the feed is ordered."""
    return [F.col(c).asc_nulls_first() for c in order]


@dataclass
class Sequenced:
    """A frame with a 1-based ``seq`` per key, plus what is needed to stitch pieces."""

    df: DataFrame
    key: list[str]
    order: list[str]
    split: bool
    summary: DataFrame | None = None  # per (key, piece): _cnt and prefix columns

    @property
    def window(self):
        return Window.partitionBy(*self.key, PART).orderBy(*order_columns(self.order))

    def finish(self) -> DataFrame:
        return self.df.drop(PART, RN, "_offset", "_carry", "_cnt")


def _in_pieces(df: DataFrame, key: list[str], order: list[str], max_rows: int) -> DataFrame | None:
    """The rows with the piece they belong to, in contiguous pieces of about ``max_rows`` at most; None if no key is that large."""
    sizes = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n").alias("largest"), F.sum("n").alias("rows")).first()
    if (sizes.largest or 0) <= max_rows:
        return None
    spark = df.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-sizes.rows // max_rows))
    ranged = df.repartitionByRange(parts, *order_columns(key), *order_columns(order))
    return materialize(ranged.withColumn(PART, F.spark_partition_id().cast("long")), "sequence-pieces")


def sequence(df: DataFrame, key: list[str] | str, order: list[str], max_key_rows: int | None = None,
             with_count: bool = False) -> Sequenced:
    """Number each key's rows in ``order`` (1-based ``seq``); optionally add the key's row count ``n``."""
    key = [key] if isinstance(key, str) else list(key)
    spark = df.sparkSession
    if max_key_rows is None:
        max_key_rows = conf_int(spark, HOT_KEY_ROWS_KEY, DEFAULT_HOT_KEY_ROWS)
    parted = _in_pieces(df, key, order, max_key_rows)
    if parted is None:
        w = Window.partitionBy(*key).orderBy(*order_columns(order))
        out = df.withColumn(PART, F.lit(0).cast("long")).withColumn(RN, F.row_number().over(w))
        out = out.withColumn("seq", F.col(RN))
        if with_count:
            out = out.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(*key)))
        return Sequenced(out, key, order, split=False)

    w = Window.partitionBy(*key, PART).orderBy(*order_columns(order))
    parted = parted.withColumn(RN, F.row_number().over(w))
    counts = parted.groupBy(*key, PART).agg(F.count(F.lit(1)).alias("_cnt"))
    wp = Window.partitionBy(*key).orderBy(PART)
    summary = counts.withColumn(
        "_offset", F.coalesce(F.sum("_cnt").over(wp.rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)).cast("long"))
    if with_count:
        summary = summary.withColumn("n", F.sum("_cnt").over(Window.partitionBy(*key)))
    out = parted.join(summary.drop("_cnt"), key + [PART], "left")
    out = out.withColumn("seq", (F.col("_offset") + F.col(RN)).cast("int")).drop("_offset")
    return Sequenced(out, key, order, split=True, summary=summary)


def add_lags(s: Sequenced, lags: dict[str, int]) -> Sequenced:
    """Add ``<field>_lag<k>``: the field's value k rows earlier in the key's order (null before the start)."""
    depth = max(lags.values())
    w = s.window
    if not s.split:
        out = s.df
        for field, d in lags.items():
            for k in range(1, d + 1):
                out = out.withColumn(f"{field}_lag{k}", F.lag(field, k).over(w))
        return Sequenced(out, s.key, s.order, s.split, s.summary)

    fields = list(lags)
    # The last `depth` rows of every piece, oldest first.
    tail_rows = (s.df.withColumn("_cnt", F.count(F.lit(1)).over(Window.partitionBy(*s.key, PART)))
                 .filter(F.col(RN) > F.col("_cnt") - F.lit(depth)))
    tails = (tail_rows.groupBy(*s.key, PART)
             .agg(F.sort_array(F.collect_list(F.struct(RN, *fields))).alias("_tail")))
    wp = Window.partitionBy(*s.key).orderBy(PART)
    carry = F.flatten(F.collect_list("_tail").over(wp.rowsBetween(-depth, -1)))
    tails = tails.withColumn("_carry", carry).select(*s.key, PART, "_carry")
    tails = tails.withColumn("_carry", F.expr(
        f"slice(_carry, greatest(size(_carry) - {depth} + 1, 1), {depth})"))
    out = s.df.join(tails, s.key + [PART], "left")
    size = F.coalesce(F.size("_carry"), F.lit(0))
    for field, d in lags.items():
        for k in range(1, d + 1):
            idx = size - F.lit(k) + F.col(RN)
            from_carry = F.when(idx >= 1, F.element_at(F.col("_carry"), idx.cast("int"))[field])
            out = out.withColumn(f"{field}_lag{k}",
                                 F.when(F.col(RN) > k, F.lag(field, k).over(w)).otherwise(from_carry))
    return Sequenced(out.drop("_carry"), s.key, s.order, s.split, s.summary)


def add_running(s: Sequenced, name: str, value: Column, how: str = "sum",
                include_current: bool = True) -> Sequenced:
    """Add a running sum or max of ``value`` over the key's rows in order.

    With ``include_current`` false the frame ends at the previous row (null for the first).
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    w = s.window
    end = 0 if include_current else -1
    tmp = f"_{name}_v"
    df = s.df.withColumn(tmp, value)
    within = agg(tmp).over(w.rowsBetween(Window.unboundedPreceding, end))
    if not s.split:
        out = df.withColumn(name, within)
        return Sequenced(out.drop(tmp), s.key, s.order, s.split, s.summary)
    per_part = df.groupBy(*s.key, PART).agg(agg(tmp).alias("_piece_agg"))
    wp = Window.partitionBy(*s.key).orderBy(PART)
    before = per_part.withColumn(
        f"_{name}_before", agg("_piece_agg").over(wp.rowsBetween(Window.unboundedPreceding, -1)))
    out = df.join(before.select(*s.key, PART, f"_{name}_before"), s.key + [PART], "left")
    prior = F.col(f"_{name}_before")
    if how == "sum":
        combined = F.coalesce(prior, F.lit(0)) + F.coalesce(within, F.lit(0))
        combined = F.when(prior.isNull() & within.isNull(), F.lit(None)).otherwise(combined)
    else:
        combined = F.greatest(prior, within)  # greatest skips nulls
    out = out.withColumn(name, combined).drop(tmp, f"_{name}_before")
    return Sequenced(out, s.key, s.order, s.split, s.summary)
