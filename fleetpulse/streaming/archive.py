"""Keep the report archive in step with the live feed, exactly once.

Each micro-batch of landed lines is decoded; rejected lines go to a quarantine
table; reports that neither the archive nor an earlier line holds (all 17
columns equal, nulls equal) are appended with their landing time as
``received_at``.  Late reports are kept.  The comparison reads only the archive
rows in the batch's event-time range, and a batch already appended is skipped,
so restarts never add a report twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions import decode
from fleetpulse.operators.archive import new_archive_rows
from fleetpulse.schema import REPORT_COLUMNS
from fleetpulse.session import path_exists, spread, touch


def append_batch(batch: DataFrame, batch_id: int, archive_path: str, work_dir: str) -> None:
    """Append one micro-batch's new reports to the archive table (``foreachBatch`` body)."""
    spark = batch.sparkSession
    marker = f"{work_dir}/appended/batch-{batch_id:09d}"
    if path_exists(spark, marker):
        return
    decoded_path = f"{work_dir}/decoded/batch-{batch_id:09d}"
    decode.without_text(decode.decode_lines(spread(batch))).write.mode("overwrite").parquet(decoded_path)
    decoded = spark.read.parquet(decoded_path)
    decode.rejected_lines(decoded).write.mode("overwrite").parquet(
        f"{work_dir}/quarantine/batch-{batch_id:09d}")
    reports = decode.decodable(decoded).filter(
        F.col("id").isNotNull() & F.col("lastupdate").isNotNull())
    bounds = reports.agg(F.min("lastupdate"), F.max("lastupdate")).first()
    if bounds[0] is not None:
        held = spark.read.parquet(archive_path).filter(
            F.col("lastupdate").between(bounds[0], bounds[1]))
        fresh = new_archive_rows(held, reports).select(*REPORT_COLUMNS, "received_at")
        staged = f"{work_dir}/staged/batch-{batch_id:09d}"
        fresh.write.mode("overwrite").parquet(staged)
        # A replay of this batch finds these rows in the archive and appends nothing.
        spark.read.parquet(staged).write.mode("append").parquet(archive_path)
    touch(spark, marker)


def start_archive_appender(spark: SparkSession, lines: DataFrame, archive_path: str,
                           work_dir: str, checkpoint: str, available_now: bool = False,
                           trigger_seconds: int = 10):
    """Start appending a stream of landed lines to the archive; returns the running query."""
    writer = (lines.writeStream
              .foreachBatch(lambda df, bid: append_batch(df, bid, archive_path, work_dir))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()
