"""Frequent lines against a plain Python count."""

import hashlib
from collections import Counter

from fleetpulse.llm.line_dedup import frequent_line_removal, frequent_lines_dropped

SCHEMA = "doc_id long, text string, lines string, dropped int"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\f\r"))


def expected(rows, min_docs=10):
    count = Counter(k for _, text in set(rows) for k in {key(x) for x in (text or "").split("\n")} if k)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if count[key(x)] < min_docs]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def test_frequent_lines_go(spark):
    rows = [(i, f"Menu \nbody {i}\n\tMENU\r\nmenu\n\nÉté {i % 2}") for i in range(12)]
    rows += [(20 + i, f"nine times\nother {i}") for i in range(9)]
    rows += [(40, None), (41, ""), (42, "\n\n"), (43, "menu"), (44, "été 0"), (None, "menu\nx"), (None, "y\nmenu"),
             (45, "nine times\nnine times"), (45, "nine times\nnine times"), (46, "a\n" * 30_000 + "menu")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(4)
    for batches in (1, 5):
        got = sorted((tuple(r) for r in frequent_line_removal(docs, batches=batches).collect()), key=str)
        assert got == expected(rows)


def test_empty_table(spark):
    assert frequent_line_removal(spark.createDataFrame([], SCHEMA)).count() == 0


def test_whole_table(spark, sf_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()]
    want = [(d, n, m, hashlib.sha256(t.encode()).hexdigest()) for d, n, m, t in expected(rows)]
    assert sorted((tuple(r) for r in frequent_lines_dropped(spark, sf_dir).collect()), key=str) == sorted(want, key=str)
