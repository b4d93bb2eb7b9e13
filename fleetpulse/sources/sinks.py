"""Result sinks: one text line per result under ``<out>/task<N>``, and the console."""

from __future__ import annotations

import bz2
import re
import sys
from base64 import b64decode, b64encode
from collections.abc import Iterator
from itertools import zip_longest
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import materialize, ship_package

_console = Lock()


def task_folder(out_dir: str, task: int) -> str:
    return f"{out_dir.rstrip('/')}/task{task}"


def write_lines(lines: DataFrame, out_dir: str, task: int, mode: str = "errorifexists",
                max_records_per_file: int = 1_000_000) -> str:
    """Write the ``line`` column as text files under ``<out_dir>/task<task>``.

    The frame's order is kept within and across the written part files.
    """
    path = task_folder(out_dir, task)
    (lines.select("line").write.mode(mode).option("maxRecordsPerFile", max_records_per_file)
     .text(path))
    return path


# Fills fields up to one width; no text in UTF-8 has this byte.
_FILL = b"\xff"


def _pack(lines: list[str]) -> tuple[int, bytes]:
    """The number of rows in a block, and the lines compressed.

    Result lines have the same fields, so their fields are aligned and each place is written for all lines together: digits
    compress far better beside others of the same place.
    """
    rows = [re.split(r"(?=\|)", f"{line}\n") for line in lines]
    widths = [max(len(field.encode()) for field in column) for column in zip_longest(*rows, fillvalue="")]
    if sum(widths) * len(rows) > 4 * sum(map(len, lines)) + 1000:  # a few very long fields: not worth aligning
        rows = [["".join(map("".join, rows))]]
        widths = [len(rows[0][0].encode())]
    aligned = b"".join(field.encode().rjust(width, _FILL) for row in rows for field, width in zip_longest(row, widths, fillvalue=""))
    return len(rows), bz2.compress(np.frombuffer(aligned, "u1").reshape(len(rows), -1).T.tobytes())


def _unpack(rows: int, block: bytes) -> str:
    """The text of a block, each line with its end."""
    return np.frombuffer(bz2.decompress(block), "u1").reshape(-1, rows).T.tobytes().translate(None, _FILL).decode()


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each batch of lines, compressed; as base64, since bytes grow by half on their way to the driver and text doesn't."""
    for batch in batches:
        if batch.num_rows:
            rows, block = _pack([str(line) for line in batch.column("line").to_pylist()])
            yield pa.RecordBatch.from_pydict({"rows": pa.array([rows], pa.int32()), "block": [b64encode(block).decode()]})


def print_lines(lines: DataFrame) -> None:
    """Print every line on the console alongside the file sink, in the frame's order, fetched one partition at a time.

    All tasks compress their lines into blocks first, and only the blocks travel. A block is printed at once, so that tasks that
    print at the same time don't mix their lines.
    """
    ship_package(lines.sparkSession)
    packed = lines.select("line").mapInArrow(_packed, "rows int, block string").withColumn("place", F.monotonically_increasing_id())
    for row in materialize(packed, "printed-lines").orderBy("place").toLocalIterator():
        text = _unpack(row.rows, b64decode(row.block))
        with _console:
            sys.stdout.write(text)
