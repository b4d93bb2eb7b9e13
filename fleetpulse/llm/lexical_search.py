"""Ranked lexical search of many queries at once, with documents in buckets by the length of their vectors.

A document's vector holds, for each query term in it, the term's impact: its occurrences, damped, and set against
the document's size. A query's score is the product of its term weights with that vector. Documents are ordered by
vector length, and neighbours form buckets. By the Cauchy-Schwarz inequality, a bucket whose longest vector is too
short for a query's best results so far holds nothing for it. Inside a bucket, the rare terms of a query are
multiplied out and the frequent ones are bounded by their lengths, which leaves few documents. Those are scored
exactly, in integers.

Queries are taken in blocks of bounded text. Each block is searched in all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type

from fleetpulse.llm.common import text_slices
from fleetpulse.llm.words import PLAIN, word_hashes
from fleetpulse.session import materialize, ship_package
from fleetpulse.sources.tables import read_table

#: Text of the queries that are searched together, in bytes; a longer query is a block of its own size.
BLOCK_BYTES = 2_000_000
#: Size normalisation in percent, and the damping of repeated terms, as parts of the impact's divisor.
SIZE_PERCENT, DAMPING = 75, 8
#: Terms in more than this part of the documents are bounded before they are multiplied out.
FREQUENT = 0.05
#: The part of the longest vectors that gives the first thresholds.
FIRST_PART = 0.02
#: Pairs of a document and a query that a bucket has at most, and products worked out at a time.
BUCKET_PAIRS, PRODUCTS = 2_000_000, 2_000_000
#: Room for rounding in bounds.
SLACK = 1 + 1e-9


@dataclass
class Queries:
    """A block of queries: for each (query, term), the place in ``terms`` and the count; sorted by query."""

    ids: pa.Array
    terms: np.ndarray
    query: np.ndarray
    term: np.ndarray
    count: np.ndarray
    weights: np.ndarray | None = None
    frequent: np.ndarray | None = None


def term_counts(texts: list[str], terms: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """(terms of each text, then for each text and distinct term: text, term or its place in ``terms``, count).

    Terms are 64-bit hashes of runs of letters, digits and characters outside ASCII, A-Z lower-cased. With ``terms``
    given, in order, others only count towards the size of their text.
    """
    data = [text.encode().lower() for text in texts]
    starts = np.cumsum([0, *(len(x) + 1 for x in data)])
    hashes, at, _ = word_hashes(b"\n".join(data), PLAIN)
    text = np.searchsorted(starts, at, "right") - 1
    sizes = np.bincount(text, minlength=len(texts))
    if terms is None:
        terms = np.unique(hashes)
        place = np.searchsorted(terms, hashes)
    else:
        place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
        known = terms[place] == hashes
        text, place = text[known], place[known]
    pairs, counts = np.unique(text * len(terms) + place, return_counts=True)
    return sizes, pairs // max(1, len(terms)), pairs % max(1, len(terms)), counts, terms


def _read_queries(items: DataFrame, kind: pa.DataType) -> Queries:
    rows = items.collect()
    _, query, term, count, terms = term_counts([row.text or "" for row in rows])
    return Queries(pa.array([row.item_id for row in rows], kind), terms, query, term, count)


def _vectors(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """(doc_id, size, terms, counts) of every document with a term; only query terms are listed."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sizes, text, term, counts, _ = term_counts([x or "" for x in part.column(1).to_pylist()], terms)
            ends = pa.array(np.searchsorted(text, np.arange(len(sizes) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (term, counts)]
            whole = pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), *lists], names=["doc_id", "size", "terms", "counts"])
            yield whole.filter(pa.array(sizes > 0))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(count, f"doc_id {kind}, size bigint, terms array<int>, counts array<int>")


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, value) of every element of a column of lists."""
    return (np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False)),
            lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64))


def _with_impacts(vectors: DataFrame, weights: np.ndarray, n_docs: int, n_terms: int) -> DataFrame:
    """(doc_id, length, terms, impacts) of the documents that hold a query term."""
    def impact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, counts = _flat(batch.column(3))
            _, term = _flat(batch.column(2))
            size = batch.column(1).to_numpy(zero_copy_only=False)
            norm = 100 - SIZE_PERCENT + SIZE_PERCENT * size * n_docs // n_terms
            impacts = 1_000_000_000 * counts // (1000 * counts + DAMPING * norm[row])
            length = np.sqrt(np.bincount(row, weights[term] * impacts.astype(float) ** 2, minlength=len(size)))
            ends = pa.array(np.searchsorted(row, np.arange(len(size) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(length), batch.column(2), pa.ListArray.from_arrays(ends, pa.array(impacts, pa.int32()))],
                                             names=["doc_id", "length", "terms", "impacts"])

    kind = vectors.schema["doc_id"].dataType.simpleString()
    return vectors.where("size(terms) > 0").mapInArrow(impact, f"doc_id {kind}, length double, terms array<int>, impacts array<int>")


class BucketSearch:
    """Finds the best documents of each query among vectors that come in buckets, the longest first."""

    def __init__(self, queries: Queries, floors: np.ndarray, top: int):
        q, self.top = queries, top
        self.n, self.n_terms, self.weights, self.frequent = len(q.ids), len(q.terms), q.weights.astype(float), q.frequent
        #: Products below a query's floor can't be among its results.
        self.floors = np.maximum(floors, 1)
        self.best = np.zeros((self.n, top), np.int64)
        square = q.count.astype(float) ** 2 * self.weights[q.term]
        self.length = np.sqrt(np.bincount(q.query, square, minlength=self.n))
        self.frequent_length = np.sqrt(np.bincount(q.query, square * self.frequent[q.term], minlength=self.n))
        # the terms of a query, and the queries of a rare term, each as slices of one array
        self.term, self.factor = q.term, q.count * q.weights[q.term]
        self.query_ends = np.searchsorted(q.query, np.arange(self.n + 1))
        rare = np.flatnonzero(~self.frequent[q.term])
        rare = rare[np.argsort(q.term[rare], kind="stable")]
        self.rare_query, self.rare_factor = q.query[rare], self.factor[rare]
        self.term_ends = np.searchsorted(q.term[rare], np.arange(self.n_terms + 1))

    def candidates(self, lengths: np.ndarray, row: np.ndarray, term: np.ndarray, impact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(document, query) pairs whose score may reach the query's floor."""
        near = self.length * lengths.max() * SLACK >= self.floors
        if not near.any():
            return np.empty(0, np.int64), np.empty(0, np.int64)
        frequent = self.frequent[term]
        rest = np.sqrt(np.bincount(row[frequent], self.weights[term[frequent]] * impact[frequent].astype(float) ** 2, minlength=len(lengths)))
        bound = rest[:, None] * self.frequent_length[None, :]
        first, many = self.term_ends[term], self.term_ends[term + 1] - self.term_ends[term]
        for part in np.split(np.arange(len(term)), np.searchsorted(np.cumsum(many), np.arange(PRODUCTS, many.sum(), PRODUCTS))):
            times = many[part]
            at = np.repeat(first[part] - np.cumsum(times) + times, times) + np.arange(times.sum())
            products = self.rare_factor[at] * np.repeat(impact[part], times).astype(float)
            bound += np.bincount(np.repeat(row[part], times) * self.n + self.rare_query[at], products, minlength=bound.size).reshape(bound.shape)
        return np.nonzero((bound * SLACK >= self.floors) & near)

    def scores(self, doc: np.ndarray, query: np.ndarray, keys: np.ndarray, impact: np.ndarray) -> np.ndarray:
        """Exact scores of pairs; ``keys`` has document and term of each impact as one number, in order."""
        out = np.zeros(len(doc), np.int64)
        first, many = self.query_ends[query], self.query_ends[query + 1] - self.query_ends[query]
        for part in np.split(np.arange(len(doc)), np.searchsorted(np.cumsum(many), np.arange(PRODUCTS, many.sum(), PRODUCTS))):
            times = many[part]
            pair = np.repeat(part, times)
            at = np.repeat(first[part] - np.cumsum(times) + times, times) + np.arange(times.sum())
            wanted = doc[pair] * self.n_terms + self.term[at]
            place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            np.add.at(out, pair, np.where(keys[place] == wanted, self.factor[at] * impact[place], 0))
        return out

    def search(self, bucket: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(document, query, score) of the bucket's best documents for each query; documents by their row."""
        row, impact = _flat(bucket.column(3))
        _, term = _flat(bucket.column(2))
        doc, query = self.candidates(bucket.column(1).to_numpy(), row, term, impact)
        score = self.scores(doc, query, row * self.n_terms + term, impact)
        kept = score >= self.floors[query]
        doc, query, score = doc[kept], query[kept], score[kept]
        by_id = np.empty(bucket.num_rows, np.int64)
        by_id[pc.sort_indices(bucket.column(0)).to_numpy()] = np.arange(bucket.num_rows)
        order = np.lexsort((by_id[doc], -score, query))
        doc, query, score = doc[order], query[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        first = place < self.top
        doc, query, score, place = doc[first], query[first], score[first], place[first]
        met = np.unique(query)
        more = np.zeros((len(met), self.top), np.int64)
        more[np.searchsorted(met, query), place] = score
        self.best[met] = -np.sort(-np.concatenate([self.best[met], more], axis=1), axis=1)[:, :self.top]
        self.floors = np.maximum(self.floors, self.best[:, -1])
        return doc, query, score


def _search(ordered: DataFrame, queries: Queries, floors: np.ndarray, top: int) -> DataFrame:
    """(number, item_id, doc_id, score, rank) of each query's best documents; number is the query's place in its block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = BucketSearch(queries, floors, top)
        rows = max(16, min(1024, BUCKET_PAIRS // searcher.n))
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                bucket = batch.slice(start, rows)
                doc, query, score = searcher.search(bucket)
                yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), queries.ids.take(pa.array(query)), bucket.column(0).take(pa.array(doc)),
                                                  pa.array(score)], names=["number", "item_id", "doc_id", "score"])

    item, doc = from_arrow_type(queries.ids.type).simpleString(), ordered.schema["doc_id"].dataType.simpleString()
    found = ordered.mapInArrow(run, f"number int, item_id {item}, doc_id {doc}, score bigint")
    best = Window.partitionBy("number").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)


def _search_block(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    vectors = materialize(_vectors(docs, queries.terms), "term-vectors")
    n_docs, n_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    holders = np.zeros(len(queries.terms), np.int64)
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = count
    queries.weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * x + 1))) for x in holders.tolist()], np.int64)
    queries.frequent = holders > FREQUENT * n_docs
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc("length"), F.col("doc_id")]
    ordered = materialize(_with_impacts(vectors, queries.weights, n_docs, n_terms).repartitionByRange(parts, *order)
                          .sortWithinPartitions(*order), "vectors-by-length")
    floors = np.zeros(len(queries.ids), np.int64)
    cut = ordered.approxQuantile("length", [1 - FIRST_PART], 0.001)
    if cut:
        first = _search(ordered.where(F.col("length") >= cut[0]), queries, floors, top)
        for row in first.where(F.col("rank") == top).select("number", "score").collect():
            floors[row.number] = row.score
    length = np.sqrt(np.bincount(queries.query, queries.count.astype(float) ** 2 * queries.weights[queries.term], minlength=len(floors)))
    shortest = float((np.maximum(floors, 1) / np.maximum(length, 1e-9)).min() / SLACK)
    return _search(ordered.where(F.col("length") >= shortest), queries, floors, top).drop("number")


def search(docs: DataFrame, items: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text",
           item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): each item's ``top`` documents with a score above 0, best first.

    Equal scores are ranked by id, null ids last. Null and empty texts have no terms: such documents are never found, such
    items find nothing. Every row of ``docs`` is a document, repeated ones too; rows of ``items`` that repeat id and text
    are one item. Empty tables give no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text")).distinct()
    kind = to_arrow_type(items.schema["item_id"].dataType)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    found = []
    for block in range(blocks):
        queries = _read_queries(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block), kind)
        if len(queries.terms):
            found.append(materialize(_search_block(docs, queries, top), "search-results"))
    if not found:
        none = F.lit(None)
        return items.where("false").select("item_id", none.cast("int").alias("rank"), none.cast(docs.schema["doc_id"].dataType).alias("doc_id"),
                                           none.cast("long").alias("score"))
    return reduce(DataFrame.unionByName, found).select("item_id", "rank", "doc_id", "score")


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
