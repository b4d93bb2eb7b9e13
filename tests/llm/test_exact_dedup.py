"""Exact duplicates against a plain Python grouping."""

import hashlib
import re
from collections import defaultdict

from fleetpulse.llm.exact_dedup import drop_exact_duplicates, exact_copies, exact_duplicates

SCHEMA = "doc_id long, text string, digest string, row int"


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[ \t-\r]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    out = []
    for key, found in groups.items():
        keep = min(found)[3]
        out += [(x[3], keep, len(found), hashlib.sha256(key.encode()).hexdigest()) for x in found]
    return sorted(out, key=str)


def rows_of(df):
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in df.collect()), key=str)


ROWS = ([(i, "same text\n" + " " * (i % 3), "x", i) for i in range(40)]
        + [(100, None, "x", 0), (101, "", None, None), (102, " \t\r\n\x0b\f", "x", 1), (103, " ", "x", 1)]
        + [(200, "Über äß", "x", 1), (201, "Überäß", "x", 1), (201, "Überäß", "x", 1), (None, "Überäß ", "x", 1)]
        + [(300, "long " * 50_000, "x", 1)] + [(400 + i, f"text {i}", "x", 1) for i in range(50)])


def test_groups_match(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(5)
    for tracked in (4096, 8):
        got = exact_duplicates(docs, tracked=tracked)
        assert rows_of(got) == expected(ROWS)
        assert got.where("kept").count() == len({r[3] for r in expected(ROWS)})


def test_documents_that_stay(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(5)
    got = drop_exact_duplicates(docs)
    assert got.columns == docs.columns
    want = sorted({(r[1], r[3]) for r in expected(ROWS)}, key=str)
    assert sorted(((r.doc_id, hashlib.sha256(re.sub(r"[ \t-\r]", "", r.text or "").encode()).hexdigest())
                   for r in got.collect()), key=str) == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(docs).count() == 0
    assert drop_exact_duplicates(docs).count() == 0


def test_whole_table(spark, sf_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert rows_of(exact_copies(spark, sf_dir)) == expected(rows)
