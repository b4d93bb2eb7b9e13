"""Near-duplicate texts by a chosen-path join of their word shingles.

Texts are sets of five-word shingles. Texts with the same set form one class, and only classes take
part. Each run of the join sends a set to the node of one shingle sampled from it; similar sets
sample the same shingle with a chance equal to their Jaccard similarity. Nodes with few sets are
compared by brute force. Larger ones are split again: each set goes on to children of further sampled
shingles, unless the node's sets are so alike that they would stay together anyway. Independent runs
are repeated until the target recall is reached for pairs at the threshold.

Brute force works on blocks of bounded size and gives, per set, the number of its links and one link
into its component. A pair that meets in several nodes counts in the first of them only, so no list of
pairs is ever made, however many copies of a text there are.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.common import document_key, pick_documents, same_document, text_slices
from fleetpulse.llm.components import connected_components
from fleetpulse.llm.words import PLAIN, mixed, run_hashes, shingles, word_hashes
from fleetpulse.session import materialize, ship_package
from fleetpulse.sources.tables import read_table

SHINGLE_WORDS, THRESHOLD, RECALL = 5, 0.8, 0.999
#: Children a split set goes to, levels of nodes, and sets up to which a node isn't split.
BRANCHES, LEVELS, SMALL_NODE = 3, 3, 64
#: Sets that are compared with each other in one task step.
BLOCK_SETS = 512


def shingle_set(text: str) -> np.ndarray:
    """Distinct shingles of the lower-cased words; fewer than five words are one shingle, none are none."""
    found = word_hashes(text.encode().lower(), PLAIN)[0]
    return np.unique(shingles(found, min(SHINGLE_WORDS, len(found)))) if len(found) else found


def sampled(items: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """For each seed, the item that comes first in the seed's random order."""
    step = max(1, 1_000_000 // len(items))
    first = [np.argmin((items[None, :] ^ part[:, None]) * np.uint64(0xD6E8FEB86659FD93), axis=1)
             for part in np.split(seeds, range(step, len(seeds), step))]
    return items[np.concatenate(first)]


def path_nodes(items: np.ndarray, runs: int) -> np.ndarray:
    """The nodes a set goes to: one per run, then the children of each, level by level."""
    nodes = mixed(np.arange(1, runs + 1, dtype=np.uint64))
    out = []
    for level in range(LEVELS):
        seeds = nodes if not level else mixed(np.repeat(nodes, BRANCHES) + np.tile(np.arange(1, BRANCHES + 1, dtype=np.uint64), len(nodes)))
        nodes = mixed(seeds ^ sampled(items, seeds))
        out.append(nodes)
    return np.concatenate(out)


def _signatures(docs: DataFrame, runs: int) -> DataFrame:
    """(doc_id, text_key, shingle_set, size, nodes) of every text with words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 2):
            sets = [shingle_set(text or "") for text in part.column(2).to_pylist()]
            rows = pa.array([i for i, x in enumerate(sets) if len(x)], pa.int64())
            sets = [x for x in sets if len(x)]
            names = [int(run_hashes(x, np.array([0]), np.array([len(x)]))[0].astype(np.int64)) for x in sets]
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(rows), part.column(1).take(rows), pa.array(names, pa.int64()),
                 pa.array([path_nodes(x, runs).astype(np.int64) for x in sets], pa.list_(pa.int64()))],
                names=["doc_id", "text_key", "shingle_set", "nodes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"doc_id {kind}, text_key bigint, shingle_set bigint, nodes array<bigint>")


def _leaves(sets: DataFrame, runs: int) -> DataFrame:
    """(node, shingle_set, members): where brute force compares which sets."""
    place, width, leaves = 0, runs, []
    level = sets.select("shingle_set", F.posexplode(F.slice("nodes", 1, runs)).alias("place", "node"))
    for depth in range(LEVELS):
        sizes = level.groupBy("node").agg(F.count("*").alias("members")).where("members > 1")
        shared = materialize(level.join(sizes, "node"), f"path-nodes-{depth}")
        large = shared.where(F.col("members") > SMALL_NODE)
        if depth == LEVELS - 1 or large.isEmpty():
            leaves.append(shared)
            break
        place, width = place + width, width * BRANCHES
        child = F.posexplode(F.slice("nodes", F.lit(place + 1) + F.col("place") * BRANCHES, BRANCHES)).alias("branch", "child")
        below = materialize(large.join(sets.select("shingle_set", "nodes"), "shingle_set")
                            .select("shingle_set", "node", "members", "place", child), f"path-children-{depth}")
        # where most sets sample the same shingle again, splitting would only copy the node
        alike = (below.groupBy("node", "members", "branch", "child").agg(F.count("*").alias("together"))
                 .groupBy("node", "members").agg(F.max("together").alias("together"))
                 .where("2 * together >= members").select("node"))
        leaves += [shared.where(F.col("members") <= SMALL_NODE), large.join(alike, "node", "left_semi")]
        level = (below.join(alike, "node", "left_anti")
                 .select("shingle_set", (F.col("place") * BRANCHES + F.col("branch")).alias("place"), F.col("child").alias("node")))
    every = leaves[0]
    for more in leaves[1:]:
        every = every.unionByName(more)
    every = every.select("node", "shingle_set", "members")
    # nodes with the same members compare the same pairs: one of them is enough
    alike = every.groupBy("node", "members").agg(F.bit_xor(F.xxhash64("shingle_set")).alias("who"), F.sum(F.xxhash64(F.lit(1), "shingle_set") % 1_000_003).alias("also"))
    return every.join(alike.groupBy("members", "who", "also").agg(F.min("node").alias("node")).select("node"), "node", "left_semi")


def similar_pairs(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Whether each two of the sets have at least the Jaccard similarity, as a square matrix."""
    sizes = np.array([len(x) for x in sets])
    items, counts = np.unique(np.concatenate(sets), return_counts=True)
    shared_items = items[counts > 1]
    row = np.repeat(np.arange(len(sets)), sizes)
    column = np.searchsorted(shared_items, np.concatenate(sets))
    inside = (column < len(shared_items)) & (np.append(shared_items, 0)[column] == np.concatenate(sets))
    row, column = row[inside], column[inside]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    step = 4096
    bounds = np.searchsorted(column, np.arange(0, len(shared_items) + step, step))
    for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
        part = np.zeros((len(sets), min(step, len(shared_items) - k * step)), np.float32)
        part[row[a:b], column[a:b] - k * step] = 1
        shared += part @ part.T
    return shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-3


def _compare(table: pa.Table, threshold: float) -> pa.Table:
    """Links among the sets of one node's block, or between those of two blocks."""
    node, left, right = (table.column(c)[0].as_py() for c in ("node", "left", "right"))
    names = table.column("shingle_set").to_numpy()
    copies = table.column("copies").to_numpy()
    block = table.column("block").to_numpy()
    near = similar_pairs([np.frombuffer(x, np.uint64) for x in table.column("items").to_pylist()], threshold)
    np.fill_diagonal(near, False)
    if left != right:
        near &= block[:, None] != block[None, :]
    root = np.arange(len(names))
    while True:  # each set takes the first set that it reaches
        reached = np.minimum(root, np.where(near, root[None, :], len(names)).min(axis=1))
        reached = reached[reached]
        if (reached == root).all():
            break
        root = reached
    linked = near.any(axis=1)
    earlier = defaultdict(list)
    for i, others in enumerate(table.column("nodes").to_pylist()):
        for other in others:
            if other < node:
                earlier[other].append(i)
    for together in earlier.values():
        near[np.ix_(together, together)] = False
    return pa.table({"shingle_set": names[linked], "links": (near @ copies)[linked], "root": names[root][linked]})


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD,
                    recall: float = RECALL) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_key, class_id, n_links, kept.

    Two documents are linked when the Jaccard similarity of their shingle sets is at least the
    threshold; n_links counts a document's linked documents, copies included. Linked documents form
    classes, named by their smallest doc_id; one document of each has kept = true (rows that repeat
    both id and text count as one). Texts without words link to nothing. Null ids come last.
    """
    spark = docs.sparkSession
    ship_package(spark)
    runs = math.ceil(math.log(1 - recall) / math.log(1 - threshold))
    keyed = document_key(docs, id_col, text_col, F.col(text_col).alias("text"))
    signed = materialize(_signatures(keyed, runs), "shingle-signatures")
    member = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    sets = materialize(signed.groupBy("shingle_set").agg(
        F.count("*").alias("copies"), F.min(member).alias("first"), F.first("nodes").alias("nodes")), "shingle-sets")
    leaves = materialize(_leaves(sets, runs), "compared-sets")

    places = leaves.withColumn("blocks", F.ceil(F.col("members") / BLOCK_SETS).cast("int"))
    wanted = places.groupBy("shingle_set").agg(F.collect_list(F.struct("node", "blocks")).alias("places"))
    chosen = wanted.join(sets.select("shingle_set", "copies", "first.doc_id", "first.text_key"), "shingle_set")
    whole = keyed.join(chosen, same_document(keyed, chosen)).select("text", "shingle_set", "copies", "places").dropDuplicates(["shingle_set"])

    def itemize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 0):
            items = [shingle_set(text).tobytes() for text in part.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.binary()), *part.columns[1:]], names=["items", *part.schema.names[1:]])

    placed = (whole.mapInArrow(itemize, "items binary, shingle_set bigint, copies bigint, places array<struct<node:bigint,blocks:int>>")
              .select("items", "shingle_set", "copies", F.col("places.node").alias("nodes"), F.explode("places").alias("at"))
              .withColumn("block", F.pmod(F.xxhash64("shingle_set"), F.col("at.blocks")).cast("int"))
              # a set meets its own block once and every other block of its node once
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("at.blocks") - 1)))
              .select(F.col("at.node").alias("node"), F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
                      "block", "shingle_set", "copies", "nodes", "items"))
    found = materialize(placed.groupBy("node", "left", "right").applyInArrow(
        lambda table: _compare(table, threshold), "shingle_set bigint, links bigint, root bigint"), "similar-sets")

    classes = connected_components(found.select(F.col("shingle_set").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("shingle_set").agg(F.sum("links").alias("links"))
    named = materialize(
        sets.join(links, "shingle_set", "left").join(classes.withColumnRenamed("node", "shingle_set"), "shingle_set", "left")
        .select("shingle_set", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "shingle_set").alias("component")), "similarity-classes")
    best = named.groupBy("component").agg(F.min("first").alias("best"))
    verdicts = named.join(best, "component").select("shingle_set", "best", "n_links")
    every = document_key(docs, id_col, text_col)
    rows = signed.select("doc_id", "text_key", "shingle_set").distinct().join(verdicts, "shingle_set")
    joined = every.join(rows, same_document(every, rows), "left")
    return joined.select(
        every["doc_id"], every["text_key"],
        F.when(F.col("best").isNull(), every["doc_id"]).otherwise(F.col("best.doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        (F.col("best").isNull() | (every["doc_id"].eqNullSafe(F.col("best.doc_id")) & (every["text_key"] == F.col("best.text_key")))).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs``, all columns as they were, with one document of each class of near duplicates."""
    kept = near_duplicates(docs, id_col, text_col).where("kept").select("doc_id", "text_key")
    return pick_documents(docs, kept, "left_semi", id_col, text_col)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its class of near duplicates and how many documents it is linked with."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select("doc_id", "class_id", "n_links", "kept")
