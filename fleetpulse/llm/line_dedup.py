"""Boilerplate lines: lines found in many documents are dropped everywhere.

A line's key is the line without white space at both ends and with A-Z lower-cased. Keys that
occur in at least ``min_docs`` documents are frequent; all their lines go. Empty keys never do.

``LineRuns`` keeps the document counts of lines over time. Each batch of documents adds one run, a
table of (line hash, documents) sorted by hash. When a level holds ``fanout`` runs they are merged
into one run of the next level, so a line is rewritten only a logarithmic number of times. Lines that
reach ``min_docs`` move to settled runs. New batches are merge-anti-joined with those first, so a
frequent line costs nothing from then on, however often it comes back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.common import SPACES, document_key, same_document
from fleetpulse.session import materialize
from fleetpulse.sources.tables import read_table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HASH = ["line_hash", "line_hash2"]


def line_key(line: Column) -> Column:
    """The line stripped of white space at both ends, with A-Z lower-cased."""
    return F.translate(F.trim(line, F.lit(SPACES)), UPPER, UPPER.lower())


def document_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text_key, position, line_hash, line_hash2) of every line whose key isn't empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = document_key(docs, id_col, text_col, F.posexplode(F.split(text, "\n", -1)).alias("position", "line"))
    keyed = lines.withColumn("key", line_key(F.col("line"))).where("key != ''")
    # two differently seeded 64-bit hashes: chance matches stay out at any number of lines
    return keyed.select("doc_id", "text_key", "position", F.xxhash64("key").alias("line_hash"),
                        F.xxhash64(F.lit(1), "key").alias("line_hash2"))


class LineRuns:
    """Document counts of line hashes in levelled sorted runs; see the module's docstring.

    ``levels`` and ``settled`` hold the tables of the runs. Runs are stored in the cluster's
    shared folder, and a merge leaves the runs it replaces in place.
    """

    def __init__(self, min_docs: int = 10, fanout: int = 3):
        self.min_docs, self.fanout = min_docs, fanout
        self.levels: list[list[DataFrame]] = [[]]
        self.settled: list[DataFrame] = []

    def add(self, lines: DataFrame) -> None:
        """Count one batch of ``document_lines`` that no earlier batch held."""
        counts = (lines.groupBy(*HASH, "doc_id", "text_key").agg(F.lit(1).alias("documents"))
                  .groupBy(*HASH).agg(F.count("*").alias("documents")))
        if self.settled:  # joined once counted: a line that half the batch holds is one row by now
            counts = counts.join(self.frequent(), HASH, "left_anti")
        self._store(counts, 0)

    def _store(self, counts: DataFrame, level: int) -> None:
        run = materialize(counts.sortWithinPartitions(*HASH), f"line-run-{level}")
        self.settled.append(run.where(F.col("documents") >= self.min_docs).select(*HASH))
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run.where(F.col("documents") < self.min_docs))
        if len(self.levels[level]) >= self.fanout:
            merged = self._merged(self.levels[level])
            self.levels[level] = []
            self._store(merged, level + 1)

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        return (reduce(DataFrame.unionByName, runs)
                .groupBy(*HASH).agg(F.sum("documents").alias("documents")))

    def frequent(self) -> DataFrame:
        """Hashes of the lines already known to be frequent."""
        return reduce(DataFrame.unionByName, self.settled)

    def all_frequent(self) -> DataFrame:
        """Hashes of all lines in at least ``min_docs`` documents so far, each once."""
        open_runs = [run for level in self.levels for run in level]
        found = self.settled + (
            [self._merged(open_runs).where(F.col("documents") >= self.min_docs).select(*HASH)] if open_runs else [])
        return reduce(DataFrame.unionByName, found).distinct()


def drop_frequent_lines(docs: DataFrame, frequent: DataFrame, lines: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Per document: doc_id, n_lines, n_dropped, kept (the other lines, joined by a line feed)."""
    dropped = (lines.join(frequent, HASH, "left_semi").groupBy("doc_id", "text_key")
               .agg(F.array_sort(F.collect_set("position")).alias("dropped")))
    text = F.coalesce(F.col(text_col), F.lit(""))
    whole = document_key(docs, id_col, text_col, F.split(text, "\n", -1).alias("lines"))
    # the kept lines are the slices between dropped positions, so a text's cost is linear in its lines
    return (whole.join(dropped, same_document(whole, dropped), "left")
            .select(whole["doc_id"], "lines", F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))
            .select("doc_id", F.size("lines").cast("long").alias("n_lines"),
                    F.size("dropped").cast("long").alias("n_dropped"),
                    F.array_join(F.flatten(F.zip_with(
                        F.array_insert("dropped", 1, F.lit(-1)), F.array_append("dropped", F.size("lines")),
                        lambda after, before: F.slice("lines", after + 2, before - after - 1))), "\n").alias("kept")))


def frequent_line_removal(docs: DataFrame, min_docs: int = 10, batches: int = 4, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Count the lines of ``docs`` in ``batches`` batches, then drop the frequent ones from all texts.

    Returns doc_id, n_lines, n_dropped and kept for every row. A null or empty text is one empty
    line. Rows that repeat an id and its text are one document when lines are counted, and each
    still gets its row. An empty table gives an empty result.
    """
    lines = materialize(document_lines(docs, id_col, text_col)
                        .withColumn("batch", F.pmod("text_key", F.lit(batches)).cast("int")), "document-lines")
    runs = LineRuns(min_docs)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch))
    return drop_frequent_lines(docs, runs.all_frequent(), lines, id_col, text_col)


def frequent_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines found in ten documents or more, as counts and a digest."""
    kept = frequent_line_removal(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
