"""Repeated passages against a search of every window."""

import hashlib
import random

from fleetpulse.llm.substring_dedup import COVER, PERIOD, remove_repeated_passages, repeated_passages_removed

CHANCE = random.Random(3)


def expected(rows, size=50):
    first, out = {}, []
    split = [(1 << 63 if d is None else d, (t or "").replace("\x0b", " ").replace("\f", " ").replace("\r", " ").replace("\n", " ").replace("\t", " ").split(" ")) for d, t in rows]
    split = [(d, [w for w in words if w]) for d, words in split]
    for d, words in split:
        for i in range(len(words) - size + 1):
            key = tuple(words[i:i + size])
            first[key] = min(first.get(key, d), d)
    for (doc_id, _), (d, words) in zip(rows, split, strict=True):
        gone = {j for i in range(len(words) - size + 1) if first[tuple(words[i:i + size])] < d for j in range(i, i + size)}
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=str)


def test_cover():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_passages(spark):
    passages = [[f"p{k}w{CHANCE.randrange(90)}" for _ in range(n)] for k, n in enumerate([49, 50, 51, 80, 200])]
    rows = []
    for i in range(80):
        words = []
        for _ in range(CHANCE.randrange(4)):
            words += [f"d{i}w{CHANCE.randrange(999)}" for _ in range(CHANCE.randrange(60))]
            p = CHANCE.choice(passages)
            a = CHANCE.choice([0, 0, CHANCE.randrange(40)])
            words += p[a:]
        rows.append((i // 2 if i < 10 else i, CHANCE.choice([" ", "\n", " \t ", "\x0b"]).join(words)))
    rows += [(None, " ".join(passages[4])), (None, " ".join(passages[4])), (500, None), (501, " "), (502, "é " * 30_000),
             (503, "é " * 60), (504, " ".join(passages[4])), (504, " ".join(passages[4])), (505, "a\x85b\xa0c d")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, document string, rank int").repartition(4)
    assert sorted((tuple(r) for r in remove_repeated_passages(docs).collect()), key=str) == expected(rows)
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_whole_table(spark, sf_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()]
    want = [(d, n, m, hashlib.sha256(t.encode()).hexdigest()) for d, n, m, t in expected(rows)]
    assert sorted((tuple(r) for r in repeated_passages_removed(spark, sf_dir).collect()), key=str) == sorted(want, key=str)
    assert sum(x[2] for x in want) > 1000
