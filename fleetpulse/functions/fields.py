"""Which fields JSON messages carry, and with which types."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import ship_package

TYPE_NAMES = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array", int: "integer",
              float: "decimal"}


def _not_json(text: str):
    raise ValueError(f"{text} is not JSON")


# Numbers are only told apart by how they are written, so their values aren't computed.
_DECODER = json.JSONDecoder(parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=_not_json)


def message_fields(text: str | None) -> set[tuple[str, str]]:
    """(path, type) of every field of a JSON object, at any depth of objects; none for any other text.

    A message nested too deeply for the parser has no fields either.
    """
    try:
        message = _DECODER.decode(text or "")
    except (ValueError, RecursionError):
        return set()
    found, left = set(), [("", message)] if isinstance(message, dict) else []
    while left:
        prefix, fields = left.pop()
        for key, value in fields.items():
            # half of a surrogate pair, written as an escape, has no UTF-8 form
            path = prefix + key.encode("utf-8", "replace").decode()
            found.add((path, TYPE_NAMES[type(value)]))
            if isinstance(value, dict):
                left.append((path + ".", value))
    return found


def _batch_profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        seen: dict[tuple[str, str], list[int]] = {}
        for text, landed in zip(batch["value"], batch["landed"]):
            for field in message_fields(text):
                entry = seen.setdefault(field, [0, landed, landed])
                entry[0] += 1
                entry[1] = min(entry[1], landed)
                entry[2] = max(entry[2], landed)
        yield pd.DataFrame([(*field, *entry) for field, entry in seen.items()],
                           columns=["path", "type", "messages", "first", "last"])


def field_profile(lines: DataFrame) -> DataFrame:
    """Per field path and type: how many lines hold it, and when the first and last of them landed.

    Each batch of lines is counted where it is read, so only its counts are shuffled.
    """
    ship_package(lines.sparkSession)
    landed = F.unix_micros(F.col("landed_at").cast("timestamp")).alias("landed")
    counts = lines.select("value", landed).mapInPandas(
        _batch_profiles, "path string, type string, messages long, first long, last long")
    return counts.groupBy("path", "type").agg(
        F.sum("messages").alias("messages"), F.timestamp_micros(F.min("first")).alias("first_landed"),
        F.timestamp_micros(F.max("last")).alias("last_landed"))
