"""Finds benchmark texts inside documents with a distributed positional inverted index.

A window is 13 consecutive words of a benchmark item; a shorter item is one window. For each window,
the two words that are rarest in the documents are its anchors. The index stores postings (word,
document, position) of the anchor words only, so frequent words cost nothing unless a window has no
others. Each posting, moved back by the word's place in the item, gives the place where the item
would start. Where the moved lists of two anchors meet, the window is compared word by word. Equal
windows are phrase matches. Where anchors are a few words off, or other words differ, a window is a
proximity match if most of its words stand near their places. An edit of the anchors themselves can hide it.

Items are taken in blocks of bounded size, so any number of them can be searched for.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetpulse.llm.common import document_key, pick_documents, same_document, text_slices
from fleetpulse.llm.words import PLAIN_WORD
from fleetpulse.session import materialize, ship_package
from fleetpulse.sources.tables import read_table

WINDOW_WORDS = 13
#: Words by which those of a proximity match may be off their places, and the share of a window's words it needs.
SLACK, LEAST_NEAR = 3, 0.8
#: Characters of the items that are searched for in one pass over the documents, about.
BLOCK_CHARS = 20_000_000

MATCH_NAMES = ["item_id", "start", "end", "exact"]
MATCH = pa.struct(list(zip(MATCH_NAMES, [pa.string(), pa.int32(), pa.int32(), pa.bool_()], strict=True)))


def words(text: str) -> list[bytes]:
    """Runs of letters and digits with A-Z lower-cased; all that isn't ASCII counts as a letter."""
    return PLAIN_WORD.findall(text.encode().lower())


class Items:
    """A block of items as word numbers, with the anchors of their windows once frequencies are known."""

    def __init__(self, texts: list[str], window: int):
        self.window, self.number = window, {}
        self.items = [np.array([self.number.setdefault(w, len(self.number)) for w in words(text)], np.int64)
                      for text in texts]

    def numbers(self, text: str) -> np.ndarray:
        """The text's words as numbers; -1 for words of no item."""
        number = self.number
        return np.array([number.get(w, -1) for w in words(text)], np.int64)

    def anchors(self, frequency: np.ndarray) -> list[tuple[int, int, int, bool]]:
        """(word, item, place in the item, needs no second anchor) of each window's two rarest words."""
        found = set()
        for k, item in enumerate(self.items):
            size = min(self.window, len(item))
            for start in range(len(item) - size + 1 if size else 0):
                rarest = start + np.argsort(frequency[item[start:start + size]], kind="stable")[:2]
                found |= {(int(item[i]), k, int(i), len(item) == 1) for i in rarest}
        return sorted(found)

    def compare(self, text: np.ndarray, k: int, start: int) -> list[tuple[int, int, int, bool]]:
        """Matches of item ``k`` in the text where it would start at ``start``: phrases, and near windows apart from them."""
        item = self.items[k]
        size = min(self.window, len(item))

        def equal(start: int) -> np.ndarray:
            """Which words of the item stand in the text when it starts at ``start``."""
            first, last = np.clip([-start, len(text) - start], 0, len(item))
            same = np.zeros(len(item), bool)
            same[first:last] = text[start + first:start + last] == item[first:last]
            return same

        exact = [(a, b) for a, b in _runs(equal(start)) if b - a >= size]
        near = np.any([equal(start + shift) for shift in range(-SLACK, SLACK + 1)], axis=0)
        windows = np.convolve(near, np.ones(size, np.int64), "valid") >= LEAST_NEAR * size
        stretches = [(a, b + size - 1) for a, b in _runs(windows)]
        found = [(k, start + a, start + b, True) for a, b in exact]
        return found + [(k, max(0, start + a), min(len(text), start + b), False) for a, b in stretches
                        if all(b <= c or d <= a for c, d in exact)]


def _runs(flags: np.ndarray) -> list[list[int]]:
    """[start, end] of each run of true values."""
    return np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0])))).reshape(-1, 2).tolist()


def _word_frequencies(docs: DataFrame, block, count: int) -> np.ndarray:
    """How often each of the block's words occurs in all documents."""
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(count + 1, np.int64)
        for part in text_slices(batches, 0):
            for text in part.column(0).to_pylist():
                total += np.bincount(block.value.numbers(text or "") + 1, minlength=count + 1)
        seen = np.flatnonzero(total[1:])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[1:][seen])], names=["word", "times"])

    out = np.zeros(count, np.int64)
    sums = docs.select("text").mapInArrow(count_words, "word bigint, times bigint").groupBy("word").agg(F.sum("times"))
    for word, times in sums.collect():  # one row per word of the block, which is bounded
        out[word] = times
    return out


def _postings(docs: DataFrame, block, wanted) -> DataFrame:
    """The index: (word, doc_id, text_key, position) of every occurrence of the wanted words."""
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 2):
            found = [block.value.numbers(text or "") for text in part.column(2).to_pylist()]
            row = np.repeat(np.arange(len(found)), [len(x) for x in found])
            place = np.concatenate([np.arange(len(x)) for x in found])
            number = np.concatenate(found)
            keep = np.flatnonzero(wanted.value[number])
            yield pa.RecordBatch.from_arrays(
                [pa.array(number[keep]), part.column(0).take(pa.array(row[keep])), part.column(1).take(pa.array(row[keep])),
                 pa.array(place[keep].astype(np.int32))], names=["word", "doc_id", "text_key", "position"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(post, f"word bigint, doc_id {kind}, text_key bigint, position int")


def _aligned(postings: DataFrame, anchors: DataFrame) -> DataFrame:
    """Per document, the (item, start) pairs where the moved lists of two anchors meet or nearly do."""
    starts = (postings.join(anchors, "word")
              .select("doc_id", "text_key", "item", "place", "alone", (F.col("position") - F.col("place")).alias("start")))
    order = Window.partitionBy("doc_id", "text_key", "item").orderBy("start", "place")
    near = ((F.col("start") - F.lag("start").over(order) <= SLACK) | (F.lead("start").over(order) - F.col("start") <= SLACK))
    return (starts.withColumn("near", near).where("alone or near")
            .groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("item", "start")).alias("places")))


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id",
               item_text: str = "text", window: int = WINDOW_WORDS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(doc_id, text_key, n_words, matches) of every row of ``docs``; text_key is a hash of the text.

    ``matches`` is an array of (item_id as a string, start, end, exact): exact ones are maximal runs of
    words equal to the item's that hold at least one window, others are stretches of near windows. Positions
    count words, the end is exclusive. Null and empty texts have no words and match nothing, whether
    document or item; repeated rows each get their row.
    """
    spark = docs.sparkSession
    ship_package(spark)
    keyed = document_key(docs, id_col, text_col, F.col(text_col).alias("text"))
    listed = items.select(F.col(item_id).cast("string").alias("item_id"), F.col(item_text).alias("text")).where("text != ''")
    size = listed.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // block_chars
    parts = [_find_block(keyed, listed.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i), window)
             for i in range(blocks)]
    if blocks == 1:
        return parts[0]
    every = reduce(DataFrame.unionByName, [x.withColumn("block", F.lit(i)) for i, x in enumerate(parts)])
    # a repeated row has its matches once per repetition and block; the count of any block tells how many there are
    whole = every.groupBy("doc_id", "text_key").agg(
        F.first("n_words").alias("n_words"), F.array_distinct(F.flatten(F.collect_list("matches"))).alias("matches"),
        F.count_if(F.col("block") == 0).alias("rows"))
    return whole.select("doc_id", "text_key", "n_words", "matches", F.explode(F.sequence(F.lit(1), "rows"))).drop("col")


def _find_block(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    spark = docs.sparkSession
    rows = items.collect()  # bounded: a block
    ids, found = [r.item_id for r in rows], Items([r.text for r in rows], window)
    block = spark.sparkContext.broadcast(found)
    anchors = found.anchors(_word_frequencies(docs, block, len(found.number)))
    wanted = np.zeros(len(found.number) + 1, bool)  # the last place is that of -1, a word of no item
    wanted[[word for word, *_ in anchors]] = True
    postings = _postings(docs.select("doc_id", "text_key", "text"), block, spark.sparkContext.broadcast(wanted))
    table = spark.createDataFrame(anchors, "word bigint, item int, place int, alone boolean")
    places = materialize(_aligned(postings, table), "aligned-anchors")
    names = spark.sparkContext.broadcast(ids)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 2):
            counts, matches = [], []
            for text, where in zip(part.column(2).to_pylist(), part.column(3).to_pylist(), strict=True):
                if where:
                    numbers = block.value.numbers(text or "")
                    every = {m for x in where for m in block.value.compare(numbers, x["item"], x["start"])}
                    matches.append([dict(zip(MATCH_NAMES, (names.value[k], a, b, e), strict=True)) for k, a, b, e in sorted(every)])
                    counts.append(len(numbers))
                else:
                    matches.append([])
                    counts.append(len(words(text or "")))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(counts, pa.int64()), pa.array(matches, pa.list_(MATCH))],
                names=["doc_id", "text_key", "n_words", "matches"])

    joined = docs.join(places, same_document(docs, places), "left").select(docs["doc_id"], docs["text_key"], "text", "places")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(match, f"doc_id {kind}, text_key bigint, n_words bigint, "
                                    "matches array<struct<item_id:string,start:int,end:int,exact:boolean>>")


def contamination(found: DataFrame, least_share: float = 0.05) -> DataFrame:
    """Per row of ``find_items``: words inside exact matches, the items they come from, and a verdict.

    A document is contaminated when at least ``least_share`` of its words, and not none, are hit.
    """
    spans = F.array_sort(F.transform(F.filter("matches", lambda m: m["exact"]), lambda m: F.struct(m["start"], m["end"])))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).alias("words"), F.lit(0).alias("past")),
        lambda sum_, m: F.struct((sum_["words"] + F.greatest(F.lit(0), m["end"] - F.greatest(m["start"], sum_["past"]))).alias("words"),
                                 F.greatest(m["end"], sum_["past"]).alias("past")), lambda sum_: sum_["words"])
    items = F.array_sort(F.array_distinct(F.transform(F.filter(
        "matches", lambda m: m["exact"] & m["item_id"].isNotNull()), lambda m: m["item_id"])))
    return found.select("doc_id", "text_key", "n_words", covered.cast("long").alias("n_hit"), items.alias("items")).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.round(F.lit(least_share) * F.col("n_words"), 6)))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs``, all columns as they were, without the documents that ``contamination`` finds tainted."""
    tainted = contamination(find_items(docs, items, id_col, text_col)).where("contaminated").select("doc_id", "text_key")
    return pick_documents(docs, materialize(tainted, "contaminated-documents"), "left_anti", id_col, text_col)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it comes from the benchmark, and whether that taints it."""
    found = find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return contamination(found).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
