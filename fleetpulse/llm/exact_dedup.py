"""Exact duplicates of texts, with frequent texts resolved before the shuffle.

Texts are equal when they are identical after all white space (space, tab, line feed, vertical
tab, form feed, carriage return) is deleted. Of equal texts, the row with the longest original
text stays; ties go to the smallest id (null ids last).

One text may make up a large part of a crawl. A bounded frequent-items sketch (the Misra-Gries
family) names the digests that may be that frequent, an exact aggregate over just those digests
finds the row that stays for each, and this small table is broadcast. Copies of frequent texts are
thus settled where they are read. All other digests have few copies and take an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetpulse.session import materialize
from fleetpulse.sources.tables import read_table

#: Digests that the sketch tracks: it finds every digest held by more than about one row in
#: a quarter of this number, and the broadcast table never has more rows than this.
TRACKED_DIGESTS = 4096


def text_digest(text: Column) -> Column:
    """SHA-256 (hex) of the text without white space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256)


def _preference(length: Column, doc_id: Column, row: Column) -> Column:
    """Orders the rows of one text: the smallest value stays."""
    return F.struct((-length).alias("shortness"), doc_id.isNull().alias("no_id"), doc_id.alias("keep_id"),
                    row.alias("row"))


def frequent_winners(keyed: DataFrame, tracked: int = TRACKED_DIGESTS) -> DataFrame:
    """(digest, best, group_size) of the most frequent digests; at most ``tracked`` rows.

    ``keyed`` has the columns digest and best (see ``_preference``). The sketch only proposes
    digests; sizes and winners are exact.
    """
    proposed = (keyed.agg(F.expr(f"approx_top_k(digest, {tracked}, {tracked})").alias("top"))
                .select(F.explode("top").alias("top"))
                .where("top.count > 1").select(F.col("top.item").alias("digest")))
    return (keyed.join(F.broadcast(proposed), "digest")
            .groupBy("digest").agg(F.min("best").alias("best"), F.count("*").alias("group_size")))


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One small row per document, stored so that later steps don't read the texts again."""
    length = F.length(F.coalesce(F.col(text_col), F.lit("")))
    return materialize(
        docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("digest"),
                    length.alias("length"), F.monotonically_increasing_id().alias("row"))
        .select("doc_id", "digest",
                _preference(F.col("length"), F.col("doc_id"), F.col("row")).alias("best")),
        "text-digests")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     tracked: int = TRACKED_DIGESTS) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    keep_id is the id of the row that stays among all rows with an equal text. Exactly one row of
    each group has kept = true, also when ids repeat or are null. Null texts equal empty ones. An
    empty table gives an empty result; other columns are not read.
    """
    keyed = _keyed(docs, id_col, text_col)
    winners = frequent_winners(keyed, tracked)
    marked = keyed.join(F.broadcast(winners.withColumnRenamed("best", "winner")), "digest", "left")
    frequent = marked.where("group_size is not null")
    text = Window.partitionBy("digest")
    others = (marked.where("group_size is null")
              .withColumn("winner", F.min("best").over(text))
              .withColumn("group_size", F.count("*").over(text)))
    return frequent.unionByName(others).select(
        "doc_id", F.col("winner.keep_id").alias("keep_id"), "group_size",
        (F.col("winner.row") == F.col("best.row")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          tracked: int = TRACKED_DIGESTS) -> DataFrame:
    """``docs`` with one row per distinct text, all columns as they were.

    Copies of frequent texts are dropped while the table is read; what remains is shuffled once
    by digest. Rows that repeat both id and text are copies too.
    """
    columns = docs.columns
    winners = frequent_winners(_keyed(docs, id_col, text_col), tracked)
    row = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("document"), F.col(id_col).alias("doc_id"),
        text_digest(F.col(text_col)).alias("digest"),
        F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("length"))
    left = row.join(F.broadcast(winners.select("digest", F.col("best.keep_id").alias("keep_id"), "best")),
                    "digest", "left").where(
        "best is null or (doc_id <=> keep_id and length = -best.shortness)")
    best = Window.partitionBy("digest").orderBy(F.desc("length"), F.col("doc_id").asc_nulls_last())
    return (left.withColumn("place", F.row_number().over(best)).where("place = 1")
            .select("document.*"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays and how many there are."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
