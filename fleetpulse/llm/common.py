"""Small helpers shared by the text operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import ship_package

#: The white space that separates words and pads lines: space, tab, line feed, vertical tab,
#: form feed and carriage return.
SPACES = " \t\n\x0b\f\r"


def document_key(docs: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    """(doc_id, text_key, *more): names a document by its id and a hash of its text.

    Rows that repeat an id with another text stay apart; rows that repeat both are one document.
    """
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_key"), *more)


def same_document(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on the columns of ``document_key``; null ids match null ids."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_key"] == right["text_key"])


def pick_documents(docs: DataFrame, listed: DataFrame, how: str, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs``, all columns as they were, that ``listed`` names (how: left_semi) or doesn't (left_anti).

    ``listed`` has the columns doc_id and text_key of ``document_key``.
    """
    whole = document_key(docs, id_col, text_col, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    named = listed.select(F.col("doc_id").alias("listed_id"), F.col("text_key").alias("listed_key"))
    return whole.join(named, F.col("doc_id").eqNullSafe(F.col("listed_id")) & (F.col("text_key") == F.col("listed_key")),
                      how).select("document.*")


def release_memory() -> None:
    """Give freed memory back to the system: Python workers live on after a task, beside those of other tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


#: Text that one slice of an Arrow batch holds, in bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: int = 1) -> Iterator[pa.RecordBatch]:
    """Each Arrow batch in slices of bounded text, so that work arrays stay small; frees memory at the end."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield batch.slice(start, end - start)
        del batch
    release_memory()


def map_texts(docs: DataFrame, id_col: str, text_col: str,
              function: Callable[[list[str]], list[pa.Array]], schema: str,
              after: Callable[[], None] = lambda: None) -> DataFrame:
    """(doc_id, *schema): a function of many texts at a time; null texts count as empty.

    ``function`` runs in the executors' Python workers and returns one array per column of
    ``schema``, each with a value per text. ``after`` runs at the end of each task, to free what
    the function remembers: workers live on and serve other queries.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for part in text_slices(batches):
                columns = function([x or "" for x in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=names)
        finally:
            after()
            release_memory()

    names = ["doc_id", *(x.split()[0] for x in schema.split(", "))]
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"doc_id {kind}, {schema}")
