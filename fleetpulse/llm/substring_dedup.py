"""Removes passages of 50 words or more that an earlier document holds too.

Hashing every window of a corpus is costly, so only anchors are hashed at first: windows of 20 words
that start at certain places modulo 31. These places form a difference cover: for any two positions, some
shift below 31 moves both onto it. Two documents that share 50 words therefore share an anchor inside them,
wherever the passage starts in each. Where an anchor is shared, the search extends to the whole windows of 50
words around it, and each of these is removed if the same words also start in a document with a
smaller id. A text that repeats an earlier one as a whole needs no search.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.common import text_slices
from fleetpulse.llm.words import UNSPACED, run_hashes, word_hashes
from fleetpulse.session import materialize, ship_package
from fleetpulse.sources.tables import read_table

WINDOW_WORDS = 50
#: Places modulo PERIOD whose differences cover every shift.
PERIOD, COVER = 31, [1, 5, 11, 24, 25, 27]


@lru_cache(1)
def covered() -> np.ndarray:
    return np.isin(np.arange(PERIOD), COVER)


def anchor_starts(words: int, window: int) -> np.ndarray:
    starts = np.arange(max(0, words - (window - PERIOD)))
    return starts[covered()[starts % PERIOD]]


def _rows(part: pa.RecordBatch, hashes: list[np.ndarray], places: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    """A row per hash: (hash, document, rank, place), for the texts of a batch in turn."""
    row = pa.array(np.repeat(np.arange(len(hashes)), [len(x) for x in hashes]))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(hashes).astype(np.int64)), part.column(0).take(row), part.column(1).take(row),
         pa.array(np.concatenate(places).astype(np.int32))], names=names)


def _anchors(documents: DataFrame, window: int) -> DataFrame:
    """(anchor, document, rank, position) of the anchors of every text that holds a whole window."""
    def hash_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 2):
            hashes, places = [], []
            for text in part.column(2).to_pylist():
                words = word_hashes(text.encode(), UNSPACED)[0]
                starts = anchor_starts(len(words) if len(words) >= window else 0, window)
                hashes.append(run_hashes(words, starts, starts + window - PERIOD + 1))
                places.append(starts)
            yield _rows(part, hashes, places, ["anchor", "document", "rank", "position"])

    return documents.mapInArrow(hash_anchors, "anchor bigint, document bigint, rank bigint, position int")


def _windows(placed: DataFrame, window: int) -> DataFrame:
    """(window_hash, document, rank, start) of the windows that hold a shared anchor."""
    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 2):
            hashes, places = [], []
            for text, anchors in zip(part.column(2).to_pylist(), part.column(3).to_pylist(), strict=True):
                words = word_hashes(text.encode(), UNSPACED)[0]
                starts = np.flatnonzero(covering(np.array(anchors) - PERIOD + 1, PERIOD, len(words) - window + 1))
                hashes.append(run_hashes(words, starts, starts + window))
                places.append(starts)
            yield _rows(part, hashes, places, ["window_hash", "document", "rank", "start"])

    return placed.mapInArrow(hash_windows, "window_hash bigint, document bigint, rank bigint, start int")


def covering(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of ``length`` places lie in a stretch of ``size`` from one of the starts."""
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, np.clip(starts, 0, length), 1)
    np.add.at(change, np.clip(starts + size, 0, length), -1)
    return np.cumsum(change[:-1]) > 0


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """(key, least): the hashes that more than one document holds, and the first of these documents.

    Counted map-side first, so a passage that a third of all documents hold is a few rows here.
    """
    return (rows.groupBy(key).agg(F.min("rank").alias("least"), F.max("rank").alias("most"))
            .where("least < most").select(key, "least"))


def _whole_copies(documents: DataFrame) -> DataFrame:
    """(document): those whose text an earlier document has as well."""
    texts = documents.select("document", "rank", F.sha2("text", 256).alias("digest"))
    return texts.join(_shared(texts, "digest"), "digest").where("least < rank").select("document").distinct()


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of every row; ``kept`` joins the kept words by one space.

    Words are runs without white space. ``window`` is at least PERIOD. A null text has no words. Ids are whole
    numbers; null ids count as largest and equal. Rows that repeat an id never remove words from each
    other. All texts are judged as they came in, not by what is left of them.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    documents = docs.select(F.xxhash64(F.col(id_col), text).alias("document"),
                            F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("rank"), text.alias("text"))
    copies = materialize(_whole_copies(documents), "whole-copies")
    searched = documents.join(copies, "document", "left_anti")
    anchors = _anchors(searched, window)
    positions = (anchors.select("anchor", "document", "position").join(_shared(anchors, "anchor").select("anchor"), "anchor")
                 .groupBy("document").agg(F.collect_set("position").alias("positions")))
    # the joins by document read one shuffle of the texts
    windows = _windows(documents.join(positions, "document").select("document", "rank", "text", "positions"), window)
    starts = (windows.join(_shared(windows, "window_hash"), "window_hash").where("least < rank")
              .groupBy("document").agg(F.collect_set("start").alias("starts")))
    found = starts.unionByName(copies.withColumn("starts", F.lit(None).cast("array<int>"))).withColumn("found", F.lit(True))
    joined = documents.join(found, "document", "left").select(
        "rank", "text", "starts", (F.col("found").isNotNull() & F.col("starts").isNull()).alias("copy"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1):
            counts, removed, kept = [], [], []
            for text, found, copy in zip(*(x.to_pylist() for x in part.columns[1:]), strict=True):
                data = text.encode()
                _, begins, ends = word_hashes(data, UNSPACED)
                starts = np.arange(len(begins) - window + 1) if copy else np.array(found or [], np.int64)
                gone = covering(starts, window, len(begins))
                stay = np.flatnonzero(~gone)
                counts.append(len(begins))
                removed.append(int(gone.sum()))
                kept.append(b" ".join(data[a:b] for a, b in zip(begins[stay].tolist(), ends[stay].tolist(), strict=True)).decode())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=["rank", "n_words", "n_removed", "kept"])

    return joined.mapInArrow(remove, "rank bigint, n_words bigint, n_removed bigint, kept string").select(
        F.when(F.col("rank") < F.lit((1 << 63) - 1), F.col("rank")).alias("doc_id"), "n_words", "n_removed", "kept")


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 words that an earlier one holds, as counts and a digest."""
    found = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
