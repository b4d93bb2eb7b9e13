"""A Merkle manifest of a table: one digest for all of it, and for each row the path that proves it belongs.

Rows are leaves, in order within their group. Runs of eight nodes become their parent until a group has one node,
and the groups' last nodes form one more tree. Each level is a table of nodes, and nodes find their run by an
equijoin with the places of their siblings, computed from their own (offsets of the slot in its run). The first
node of each run then emits the parent. No step sees more than one run at a time, whatever a group's size.

A manifest is two tables. ``leaves`` has each row's digest and its siblings. ``branches`` has the path from each
run of leaves to the root, so that what rows have in common is stored once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.ranking import global_row_number
from fleetpulse.session import materialize

#: Nodes that have one parent.
ARITY = 8
STEPS = "array<struct<before:string,after:string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 (hex) of a row's values: each as its UTF-8 byte count, a colon and its text; ``-`` if null."""
    parts = []
    for column in columns:
        text = column.cast("string")
        parts.append(F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)))
    return F.sha2(F.concat(*parts), 256)


@dataclass
class Manifest:
    """``leaves``: row_id, digest, tree, place, before, after (null for the only row of a group).

    ``branches``: tree, place (of the run), path, subroot, root.
    """

    leaves: DataFrame
    branches: DataFrame


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Nodes with the digests of their run's others joined as text: those before them and those after them."""
    slot = F.col("place") % arity
    wanted = nodes.select("tree", "place", F.explode(F.sequence(F.lit(1), F.lit(arity - 1))).alias("offset")).select(
        "tree", "place", (F.col("place") - slot + (slot + F.col("offset")) % arity).alias("sibling"))
    others = nodes.select("tree", F.col("place").alias("sibling"), F.col("digest").alias("other"))
    found = wanted.join(others, ["tree", "sibling"])

    def joined(side: Column) -> Column:
        run = F.sort_array(F.collect_list(F.when(side, F.struct("sibling", "other"))))
        return F.array_join(F.transform(run, lambda x: x["other"]), "")

    texts = found.groupBy("tree", "place").agg(joined(F.col("sibling") < F.col("place")).alias("before"),
                                               joined(F.col("sibling") > F.col("place")).alias("after"))
    return nodes.join(texts, ["tree", "place"], "left").fillna("", ["before", "after"])


def _levels(nodes: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """(each level's nodes with their siblings, every tree's last node with its level).

    ``nodes`` has the columns tree, place (from 0), members (nodes of the tree) and digest; more columns stay on
    the first level.
    """
    levels, tops = [], []
    largest = nodes.agg(F.max("members")).first()[0] or 0
    while True:
        tops.append(nodes.where("members = 1").select("tree", "digest", F.lit(len(levels)).alias("level")))
        if largest <= 1:
            break
        level = materialize(_with_siblings(nodes.where("members > 1"), arity), f"manifest-level-{len(levels)}")
        levels.append(level)
        nodes = level.where(F.col("place") % arity == 0).select(
            "tree", F.expr(f"place div {arity}").alias("place"), F.ceil(F.col("members") / arity).alias("members"),
            F.sha2(F.concat("digest", "after"), 256).alias("digest"))
        largest = -(-largest // arity)
    every = tops[0]
    for top in tops[1:]:
        every = every.unionByName(top)
    return levels, materialize(every, "manifest-tops")


def _paths(levels: list[DataFrame], tops: DataFrame, arity: int, down_to: int) -> DataFrame:
    """(tree, place, path, ...): the steps from each node of a level to the root, from the top level down.

    ``tops`` has each tree's last node, its level, the path from there on, and columns that all nodes below take over.
    """
    shared = [c for c in tops.columns if c not in ("tree", "level", "path")]
    found = None
    for depth in range(len(levels), down_to - 1, -1):
        ends = tops.where(F.col("level") == depth).select("tree", F.lit(0).cast("long").alias("place"), "path", *shared)
        if found is not None:
            above = found.withColumnRenamed("place", "run")
            below = levels[depth].select("tree", "place", F.expr(f"place div {arity}").alias("run"), "before", "after")
            ends = ends.unionByName(below.join(above, ["tree", "run"]).select(
                "tree", "place", F.concat(F.array(F.struct("before", "after")), "path").alias("path"), *shared))
        found = ends
    return found


def build_manifest(rows: DataFrame, id_col: str, digest: Column, group: Column | None = None, arity: int = ARITY) -> Manifest:
    """The manifest of ``rows``; ``digest`` is a row's leaf (see ``row_digest``), ``group`` what its tree is named by.

    Groups are ordered by value and rows by id, nulls first; rows that repeat an id are ordered by digest, and each is
    a leaf of its own. An empty table gives two empty tables.
    """
    group = F.lit(0) if group is None else group
    leaves = rows.select(F.col(id_col).alias("row_id"), group.alias("name"), digest.alias("digest"))
    ordered = global_row_number(leaves, [F.col(c).asc_nulls_first() for c in ("name", "row_id", "digest")], "number")
    # a tree is named by the number of its first row, which keeps the trees in order
    sizes = ordered.groupBy(F.col("name").alias("tree_name")).agg(F.min("number").alias("tree"), F.count("*").alias("members"))
    nodes = materialize(ordered.join(sizes, F.col("name").eqNullSafe(F.col("tree_name"))).select(
        "tree", (F.col("number") - F.col("tree")).alias("place"), "members", "digest", "row_id"), "manifest-leaves")
    levels, subroots = _levels(nodes, arity)

    whole = global_row_number(subroots.withColumnsRenamed({"tree": "below", "level": "height"}), [F.col("below")], "number")
    count = whole.count()
    groups = whole.select(F.lit(0).cast("long").alias("tree"), (F.col("number") - 1).alias("place"),
                          F.lit(count).cast("long").alias("members"), "digest", "below", "height")
    upper, root = _levels(groups, arity)
    root = root.select("tree", "level", F.array().cast(STEPS).alias("path"), F.col("digest").alias("root"))
    ends = (_paths(upper, root, arity, 0).join(groups, ["tree", "place"])
            .select(F.col("below").alias("tree"), F.col("height").alias("level"), "path", F.col("digest").alias("subroot"), "root"))
    ends = materialize(ends, "manifest-groups")

    single = nodes.where("members = 1").select("row_id", "digest", "tree", "place", F.lit(None).cast("string").alias("before"),
                                               F.lit(None).cast("string").alias("after"))
    runs = ends.where("level = 0").select("tree", F.lit(0).cast("long").alias("place"), "path", "subroot", "root")
    if levels:
        single = single.unionByName(levels[0].select(*single.columns))
        runs = runs.unionByName(_paths(levels, ends, arity, 1))
    return Manifest(single, materialize(runs, "manifest-branches"))


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along its path."""
    return F.aggregate(path, digest, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def check_rows(rows: DataFrame, id_col: str, digest: Column, manifest: Manifest, arity: int = ARITY) -> DataFrame:
    """Whether each row is still the one in the manifest.

    Per row: row_id, leaf (the manifest's digest of it), subroot, root, proof_sha256 (of the siblings along its path),
    folded_root (where the row's present digest leads) and verified (whether that is the root). A row whose id the manifest
    lacks has nulls and verified = false. An id, null included, names one leaf: of rows that repeat an id, those equal to the
    one with the smallest digest are verified.
    """
    present = rows.select(F.col(id_col).alias("row_id"), digest.alias("present"))
    first = F.min(F.struct("digest", "tree", "place", "before", "after")).alias("leaf")
    known = manifest.leaves.groupBy(F.col("row_id").alias("known_id")).agg(first)
    found = present.join(known, F.col("row_id").eqNullSafe(F.col("known_id")), "left").select(
        "row_id", "present", "leaf.*").withColumn("run", F.expr(f"place div {arity}"))
    branches = manifest.branches.withColumnRenamed("place", "run")
    own = F.when(F.col("before").isNull(), F.array().cast(STEPS)).otherwise(F.array(F.struct("before", "after")))
    steps = found.join(branches, ["tree", "run"], "left").withColumn("path", F.concat(own, "path"))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    return steps.select(
        "row_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        fold(F.col("present"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
