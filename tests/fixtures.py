"""Small report tables for the five tasks."""

from __future__ import annotations

from pyspark.sql import SparkSession

from pyspark.sql import types as T

from fleetpulse.schema import REPORT_COLUMNS, REPORT_SCHEMA

T0 = 1734040000000  # 2024-12-12 21:46:40 UTC

DEFAULTS = dict(id="1", vtype=1, ltype=1, lat=49.2, lng=16.6, bearing=90.0, lineid=1,
                linename="1", routeid=100, course="1", lf="false", delay=0.0, laststopid=1,
                finalstopid=2, isinactive="false", lastupdate=T0, globalid=None)


def reports(spark: SparkSession, rows: list[dict]):
    """A report DataFrame with a line_id per row; unspecified fields take defaults."""
    full = []
    for i, r in enumerate(rows):
        d = dict(DEFAULTS, **r)
        if d["globalid"] is None:
            d["globalid"] = f"{{G-{i:06d}}}"
        full.append(tuple([i + 1] + [d[c] for c in REPORT_COLUMNS]))
    schema = T.StructType([T.StructField("line_id", T.LongType())] + list(REPORT_SCHEMA.fields))
    return spark.createDataFrame(full, schema)
