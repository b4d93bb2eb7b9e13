"""Near duplicates against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from fleetpulse.llm import jaccard_join
from fleetpulse.llm.jaccard_join import near_duplicates, similar_documents, similar_pairs

CHANCE = random.Random(4)


def shingles(text):
    own = re.findall(r"[0-9a-z\x80-\U0010ffff]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    size = min(5, len(own))
    return frozenset(tuple(own[i:i + size]) for i in range(len(own) - size + 1)) if own else frozenset()


def expected(rows):
    sets = [shingles(text) for _, text in rows]
    at = {}
    for i, x in enumerate(sets):
        for s in x:
            at.setdefault(s, []).append(i)
    links, root = [set() for _ in rows], list(range(len(rows)))
    for i, x in enumerate(sets):
        for j in {j for s in x for j in at[s] if j < i}:
            if 5 * len(x & sets[j]) >= 4 * len(x | sets[j]):
                links[i].add(j), links[j].add(i)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, x in enumerate(links):
        for j in x:
            a, b = sorted((find(i), find(j)))
            root[b] = a
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), 1 << 60), doc_id if doc_id is not None else 1 << 60)
    return sorted(((d, least[find(i)] if d is not None or least[find(i)] < 1 << 60 else None, len(links[i])) for i, (d, _) in enumerate(rows)), key=str)


def got(frame):
    return sorted(((r.doc_id, r.class_id, r.n_links) for r in frame.collect()), key=str)


def edited(words, share):
    return " ".join(CHANCE.choice(["one", "other", "more"]) if CHANCE.random() < share else w for w in words)


@pytest.mark.parametrize("small, block", [(64, 512), (6, 7)])
def test_links_and_classes(spark, monkeypatch, small, block):
    monkeypatch.setattr(jaccard_join, "SMALL_NODE", small)
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block)
    rows, shared = [], [f"s{i}" for i in range(60)]
    for group in range(12):
        base = [f"g{group}w{CHANCE.randrange(400)}" for _ in range(120)] + shared
        rows += [(len(rows) + k, edited(base, 0.015)) for k in range(CHANCE.choice([1, 2, 3, 30]))]
    rows += [(900, None), (901, ""), (902, "..."), (903, "two words"), (904, "Two, words!"), (905, "two words more"), (None, "alone"),
             (906, rows[3][1].upper()), (907, "long " * 30_000), (908, "long long long long long long")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, nodes string, copies int").repartition(3)
    frame = near_duplicates(docs, recall=0.999999).cache()
    assert got(frame) == expected(rows)
    assert frame.where("kept").count() == len({c if c is not None else "none" for _, c, _ in expected(rows)})


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (1, None), (1, "other text")], "doc_id long, text string")
    assert got(near_duplicates(docs)) == [(1, 1, 0), (1, 1, 0), (1, 1, 1), (1, 1, 1)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_similarity_is_exact():
    sets = [np.unique(np.array(CHANCE.choices(range(40), k=CHANCE.randrange(1, 60)), np.uint64)) for _ in range(60)]
    want = [[5 * len({*a.tolist()} & {*b.tolist()}) >= 4 * len({*a.tolist()} | {*b.tolist()}) for b in sets] for a in sets]
    assert (similar_pairs(sets, 0.8) == np.array(want)).all()


def test_whole_table(spark, sf_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()]
    found, want = got(similar_documents(spark, sf_dir)), expected(rows)
    assert len(found) == len(want)
    assert sum(a == b for a, b in zip(found, want, strict=True)) >= 0.995 * len(want)
