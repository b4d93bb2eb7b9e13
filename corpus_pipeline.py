"""Turns raw documents into token ids for training, in stages that each read what the last one kept.

Language identification drops documents in no known language, exact and near deduplication keep one copy of
each text, decontamination drops documents that hold benchmark items, and byte-level encoding writes the
token ids of what is left. Every stage but the last returns the columns of ``documents``.

    STAGES                  (name, function) pairs in order; a function takes (spark, docs, data_dir)
    run(spark, data_dir)    runs them all and returns the encoded documents
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.byte_bpe import encode_texts, read_ranks
from fleetpulse.llm.decontaminate import drop_contaminated
from fleetpulse.llm.exact_dedup import drop_exact_duplicates
from fleetpulse.llm.jaccard_join import drop_near_duplicates
from fleetpulse.llm.language_id import fit_prototypes, keep_identified
from fleetpulse.session import materialize
from fleetpulse.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a known language; the languages are learned from the labelled documents."""
    return keep_identified(docs, fit_prototypes(docs))


def deduplicate_exact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    return drop_exact_duplicates(docs)


def deduplicate_near(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that aren't largely made of items of the table ``benchmark``."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, n_tokens, token_ids, text): ids as little-endian unsigned 32-bit integers, and the text they decode to."""
    return encode_texts(docs, read_ranks(), decode=True).select("doc_id", F.expr("octet_length(token_ids) div 4").cast("long").alias("n_tokens"), "token_ids",
                          F.decode("decoded", "UTF-8").alias("text"))


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", deduplicate_exact),
    ("near deduplication", deduplicate_near),
    ("benchmark decontamination", decontaminate),
    ("byte-level encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's table is written to the shared folder and read by the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
