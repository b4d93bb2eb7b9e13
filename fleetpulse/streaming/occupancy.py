"""Area occupancy on the live feed: distinct active vehicles per area and minute.

The cleaned stream (on-time reports only) is matched against the static
area table and reduced in state to a few entries per (area, minute), each with its
share of the vehicles.  A minute leaves the state whole once the watermark passes its end,
so the sink adds up its vehicles and reports per area; each minute is emitted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators.areas import reports_in_areas
from fleetpulse.streaming.cleaning import END_OF_INPUT_MS, cleaned_stream
from fleetpulse.streaming.tasks import WATERMARK_DELAY, write_batch_once

# State entries that share the vehicles of an area and minute.  Fixed for the life of a checkpoint.
VEHICLE_SHARES = 8


def occupancy_rows(cleaned: DataFrame, areas: DataFrame) -> DataFrame:
    """Per area, minute and share of the vehicles: distinct vehicles and reports inside, emitted when the minute closes."""
    timed = (cleaned.filter(~F.col("late"))
             .withColumn("ts", F.timestamp_millis("lastupdate"))
             .withWatermark("ts", WATERMARK_DELAY))
    live = timed.filter(F.col("ts") < F.timestamp_millis(F.lit(END_OF_INPUT_MS)))
    inside = reports_in_areas(live.select("id", "lat", "lng", "ts"), areas)
    share = F.pmod(F.xxhash64("id"), F.lit(VEHICLE_SHARES)).alias("share")
    shares = (inside.groupBy("area_id", F.window("ts", "1 minute"), share)
              .agg(F.collect_set("id").alias("ids"), F.count(F.lit(1)).alias("reports")))
    return shares.select("area_id", F.col("window.start").alias("minute"), F.size("ids").alias("vehicles"), "reports")


def write_minutes(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Sink: count each closed minute's vehicles and reports per area."""
    counted = batch.groupBy("area_id", "minute").agg(F.sum("vehicles").alias("vehicles"), F.sum("reports").alias("reports"))
    write_batch_once(batch, counted, f"{out_dir}/batch-{batch_id:09d}")


def start_occupancy(spark: SparkSession, clean_dir: str, areas: DataFrame, out_dir: str,
                    checkpoint: str, available_now: bool = False, trigger_seconds: int = 10):
    """Start the occupancy stream over stage one's output; returns the running query."""
    rows = occupancy_rows(cleaned_stream(spark, clean_dir), areas)
    writer = (rows.writeStream.outputMode("append")
              .foreachBatch(lambda df, bid: write_minutes(df, bid, out_dir))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()
