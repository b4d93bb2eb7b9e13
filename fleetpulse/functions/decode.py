"""Decode landed feed lines into typed report rows, with one outcome per line.

Decoding is strict about types: a string field takes a JSON string (a number or
boolean is kept as its JSON text), integer fields need an integral JSON number
and double fields any JSON number.  A string in a numeric field, invalid JSON,
a non-object, text after the message or a blank line gives no report.  Missing keys and nulls give null
fields; unknown keys are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.schema import ATTRIBUTE_TYPES, CORRUPT_COLUMN, END_FIELD, LINE_SCHEMA, REPORT_COLUMNS

# Outcomes of line validation, in the order they are tested.
BLANK = "blank"
MALFORMED = "malformed"
NO_ID = "no_id"
NO_TIME = "no_time"
NO_ACTIVITY = "no_activity"
OK = "ok"
REJECT_REASONS = [BLANK, MALFORMED, NO_ID, NO_TIME, NO_ACTIVITY]

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN,
                 "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


# Fields that keep a number or boolean as its JSON text.
_TEXTS = [name for name, kind in ATTRIBUTE_TYPES.items() if kind == T.StringType()]
_END = "end of line"


def _written(name: str, pattern: str) -> str:
    """Pattern of a field whose value is written in a given way; as quotes in strings are escaped, it meets keys only."""
    return rf'"{name}"\s*:\s*{pattern}'


def message_column(value: Column) -> Column:
    """The decoded line: ``line``, an array of its values, and the corrupt-record column.

    The parser stops after the first value of a text.  A closing element behind the message shows that the
    message ends where its line ends.
    """
    wrapped = F.concat(F.lit('{"line":['), value, F.lit(f',{{"{END_FIELD}":"{_END}"}}]}}'))
    return F.from_json(wrapped, LINE_SCHEMA, _JSON_OPTIONS)


def _is_message(line: Column, value: Column) -> Column:
    """Whether the line is one object with fields of the right types."""
    msg, end = F.get(line["line"], F.lit(0)), F.get(line["line"], F.lit(1))

    def nested(name: str) -> Column:
        # The parser keeps an object or array in a text field as text.  Only the line tells it from a string.
        text = msg["attributes"][name]
        looks = text.startswith("[") | text.startswith('{"') | (text == "{}")
        return F.coalesce(looks & value.rlike(_written(name, r"[\[{]")), F.lit(False))

    whole = line[CORRUPT_COLUMN].isNull() & (F.size(line["line"]) == 2) & (end[END_FIELD] == _END) & msg.isNotNull()
    return F.coalesce(whole, F.lit(False)) & ~reduce(Column.__or__, map(nested, _TEXTS))


def _text(msg: Column, name: str, value: Column) -> Column:
    """A text field.  The parser reformats numbers with a fraction or exponent, so these are read from the line."""
    text = msg["attributes"][name]
    number = F.regexp_extract(value, _written(name, r"(-?[0-9][-+.eE0-9]*)"), 1)
    return F.when(text.contains("."), F.coalesce(F.nullif(number, F.lit("")), text)).otherwise(text)


def report_columns(msg: Column, value: Column) -> list[Column]:
    """The 17 report columns taken from a decoded message and its line: lat = y, lng = x."""
    places = {"lat": msg["geometry"]["y"], "lng": msg["geometry"]["x"]}
    return [(places[name] if name in places else _text(msg, name, value) if name in _TEXTS else msg["attributes"][name]).alias(name)
            for name in REPORT_COLUMNS]


def is_blank(value: Column) -> Column:
    return value.isNull() | value.rlike(r"^\s*$")


def decode_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Keep every line and add the 17 report columns plus ``outcome``.

    ``outcome`` is the first reject reason that applies ('blank', 'malformed',
    'no_id', 'no_time', 'no_activity') or 'ok'.  Report columns are null for
    blank and malformed lines.  The JSON is parsed once per line.
    """
    value = F.col(value_col)
    # The parsed message and the blank test come out of a one-element generator, so that they are plain
    # attributes: filters on the outcome cannot be pushed below it and inline the JSON parse once per
    # reference.  Every line is parsed and tested exactly once.
    tested = F.transform(F.array(message_column(value)), lambda line: F.when(_is_message(line, value), F.get(line["line"], F.lit(0))))
    probe = F.struct(F.get(tested, F.lit(0)).alias("message"), is_blank(value).alias("blank"))
    parsed = lines.select("*", F.explode(F.array(probe)).alias("_p"))
    msg = F.col("_p.message")
    outcome = (F.when(F.col("_p.blank"), BLANK)
               .when(msg.isNull(), MALFORMED)
               .when(msg["attributes"]["id"].isNull(), NO_ID)
               .when(msg["attributes"]["lastupdate"].isNull(), NO_TIME)
               .when(msg["attributes"]["isinactive"].isNull(), NO_ACTIVITY)
               .otherwise(OK))
    return parsed.select(*lines.columns, *report_columns(msg, value), outcome.alias("outcome"))


def without_text(decoded: DataFrame) -> DataFrame:
    """Decoded lines, of which only those that cannot serve as reports keep their text."""
    return decoded.withColumn("value", F.when(F.col("outcome") != OK, F.col("value")))


def decodable(decoded: DataFrame) -> DataFrame:
    """Lines that decoded into a report (any outcome but blank and malformed)."""
    return decoded.filter(~F.col("outcome").isin(BLANK, MALFORMED))


def parse_reports(lines: DataFrame) -> DataFrame:
    """One typed report row per decodable line: line_id plus the 17 report columns."""
    return decodable(decode_lines(lines)).select("line_id", *REPORT_COLUMNS)


def rejected_lines(decoded: DataFrame) -> DataFrame:
    """Lines that cannot serve as reports, each with its first reason."""
    return (decoded.filter(F.col("outcome") != OK)
            .select("line_id", "file_name", "value", F.col("outcome").alias("reason")))
