"""Schemas of the landed feed, the decoded report row and the archive."""

from pyspark.sql import types as T

# The 17 report columns in their fixed order.
REPORT_COLUMNS = [
    "id", "vtype", "ltype", "lat", "lng", "bearing", "lineid", "linename", "routeid",
    "course", "lf", "delay", "laststopid", "finalstopid", "isinactive", "lastupdate",
    "globalid",
]

# Types of the fields under "attributes" in a message.
ATTRIBUTE_TYPES = {
    "id": T.StringType(),
    "vtype": T.IntegerType(),
    "ltype": T.IntegerType(),
    "bearing": T.DoubleType(),
    "lineid": T.IntegerType(),
    "linename": T.StringType(),
    "routeid": T.IntegerType(),
    "course": T.StringType(),
    "lf": T.StringType(),
    "delay": T.DoubleType(),
    "laststopid": T.IntegerType(),
    "finalstopid": T.IntegerType(),
    "isinactive": T.StringType(),
    "lastupdate": T.LongType(),
    "globalid": T.StringType(),
}

REPORT_TYPES = dict(ATTRIBUTE_TYPES, lat=T.DoubleType(), lng=T.DoubleType())

CORRUPT_COLUMN = "_corrupt_record"

# A message: {"geometry": {"x": lng, "y": lat, ...}, "attributes": {...}}.
# Keys outside these two structs (spatialReference, speed, note, ...) are ignored,
# so their content can never reject a line.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("geometry", T.StructType([
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
    ])),
    T.StructField("attributes", T.StructType(
        [T.StructField(name, dtype) for name, dtype in ATTRIBUTE_TYPES.items()])),
])

# A line as it is parsed: an array of its one message and a closing element that has only this field.
END_FIELD = "fleetpulse_end"
LINE_SCHEMA = T.StructType([
    T.StructField("line", T.ArrayType(T.StructType([*MESSAGE_SCHEMA.fields, T.StructField(END_FIELD, T.StringType())]))),
    T.StructField(CORRUPT_COLUMN, T.StringType()),
])

REPORT_SCHEMA = T.StructType([T.StructField(c, REPORT_TYPES[c]) for c in REPORT_COLUMNS])

# One row per landed text line.
FEED_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

ARCHIVE_SCHEMA = T.StructType(
    list(REPORT_SCHEMA.fields) + [T.StructField("received_at", T.TimestampType())])

AREA_SCHEMA = T.StructType([
    T.StructField("area_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat_min", T.DoubleType()),
    T.StructField("lat_max", T.DoubleType()),
    T.StructField("lng_min", T.DoubleType()),
    T.StructField("lng_max", T.DoubleType()),
])

# Per-vehicle event order used by every sequence operator: event time, then the
# message id, then the delay (ascending, nulls first) so that ties are broken
# deterministically without dropping repeats.
SEQUENCE_ORDER = ["lastupdate", "globalid", "delay"]
