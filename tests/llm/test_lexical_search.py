"""Ranked search against scoring every document, with ties, odd rows and several blocks of queries."""

import math
import random
import re
from collections import Counter

import pytest

from fleetpulse.llm import lexical_search
from fleetpulse.llm.lexical_search import documents_for_items, search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items, top=10):
    """(item_id, rank, doc_id, score), every document scored."""
    terms = [(doc_id, Counter(words(text))) for doc_id, text in docs if words(text)]
    holders = Counter(term for _, found in terms for term in found)
    total = sum(sum(found.values()) for _, found in terms)
    out = []
    for item_id, text in set(items):
        wanted = Counter(words(text))
        weights = {t: math.floor(1000 * math.log((2 * len(terms) + 2) / (2 * holders[t] + 1))) for t in wanted}
        scored = []
        for doc_id, found in terms:
            norm = 25 + 75 * sum(found.values()) * len(terms) // total
            score = sum(n * weights[t] * (10**9 * found[t] // (1000 * found[t] + 8 * norm)) for t, n in wanted.items() if t in found)
            scored += [(-score, doc_id is None, doc_id or 0)] if score else []
        out += [(item_id, rank, None if none else doc_id, -score) for rank, (score, none, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=str)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def corpus():
    chance = random.Random(8)
    vocabulary = ["".join(chance.choices("abcdeé", k=chance.randrange(1, 7))) for _ in range(300)]
    text = lambda n: " ".join(chance.choices(vocabulary, [1 / (i + 1) for i in range(300)], k=n))
    docs = [(i, text(chance.randrange(1, 120))) for i in range(400)]
    copy = text(50)
    docs += [(1000 + i, copy) for i in range(150)] + [(2000, None), (2001, ""), (2002, "... --"), (None, copy), (2003, copy), (2003, copy), (2004, text(40_000))]
    items = [(i, text(20)) for i in range(30)] + [(50, copy[:90]), (51, None), (52, "ÿÿ unknown"), (53, "A " + copy.upper()), (54, copy), (54, copy), (None, text(9))]
    return docs, items


def test_equals_scoring_everything(spark, corpus, monkeypatch):
    docs, items = corpus
    table = spark.createDataFrame([(*row, "x", 1) for row in docs], "doc_id long, text string, terms string, score int").repartition(5)
    queries = spark.createDataFrame(items, "item_id long, text string")
    want = expected(docs, items)
    assert rows_of(search(table, queries)) == want
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 1500)
    monkeypatch.setattr(lexical_search, "BUCKET_PAIRS", 600)
    monkeypatch.setattr(lexical_search, "PRODUCTS", 50)
    assert rows_of(search(table, queries)) == want
    assert rows_of(search(table, queries, top=3)) == expected(docs, items, 3)


def test_empty_tables(spark, corpus):
    docs, items = (spark.createDataFrame(rows, f"{name} long, text string") for rows, name in zip(corpus, ("doc_id", "item_id")))
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
    assert search(docs, items.limit(0)).count() == 0


def test_whole_table(spark, sf_dir):
    read = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{sf_dir}/{name}.parquet").select(key, "text").collect()]
    assert rows_of(documents_for_items(spark, sf_dir)) == expected(read("documents", "doc_id"), read("benchmark", "item_id"))
