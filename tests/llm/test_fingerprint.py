"""Fingerprints: equality, likeness and the places of edits, on made-up texts."""

import random

from pyspark.sql import functions as F

from fleetpulse.llm.fingerprint import changed_paragraphs, fingerprints, likeness

CHANCE = random.Random(4)


def paragraph(words):
    return " ".join("".join(CHANCE.choices("abcdefgh", k=5)) for _ in range(words))


def compared(spark, pairs):
    """(likeness, changed paragraphs) of each two texts."""
    rows = [(2 * i + j, text, "x") for i, pair in enumerate(pairs) for j, text in enumerate(pair)]
    prints = {r.doc_id: r.fingerprint for r in fingerprints(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()}
    both = spark.createDataFrame([(i, prints[2 * i], prints[2 * i + 1]) for i in range(len(pairs))], "i int, a string, b string")
    return [(r.near, [tuple(x) for x in r.places]) for r in both.select(
        "i", likeness(F.col("a"), F.col("b")).alias("near"), changed_paragraphs(F.col("a"), F.col("b")).alias("places")).orderBy("i").collect()]


def places(text):
    """(section, paragraph) of each line, by the rule that a section ends after an empty line or a digest that starts with 0."""
    from hashlib import sha256
    out, section, place = [], 1, 0
    for line in text.split("\n"):
        place += 1
        out.append((section, place))
        if not line.strip(" ") or sha256(line.encode()).hexdigest()[0] == "0":
            section, place = section + 1, 0
    return out


def test_edits_are_located(spark):
    lines = [paragraph(30) if i % 9 else "" for i in range(200)]
    old = "\n".join(lines)
    edited = list(lines)
    edited[40], edited[150] = edited[40] + " more", paragraph(30)
    new = "\n".join(edited)
    inserted = "\n".join([*lines[:77], paragraph(12), *lines[77:]])
    (near, found), (same, none), (longer, added), (other, _) = compared(
        spark, [(old, new), (old, old), (old, inserted), (old, "\n".join(paragraph(30) for _ in range(200)))])
    assert found == [places(new)[40], places(new)[150]] and 0.98 < near < 1
    assert (same, none) == (1, [])
    assert added == [places(inserted)[77]] and longer > 0.99
    assert other < 0.02


def test_odd_texts(spark):
    long = "a" * 100_000 + " \t" * 50_000
    same = compared(spark, [(None, ""), (long, long)])
    assert same == [(1, []), (1, [])]
    spaced, = compared(spark, [("a b", "a  b")])
    assert spaced == (1, [(1, 1)])
    assert [near for near, _ in compared(spark, [("", " "), ("a", "b"), ("\n\n", "\n")])] == [0, 0, 0]
    assert all(0.4 < near < 1 for near, _ in compared(spark, [(long, long + "b"), ("日本" * 90, "日本" * 80)]))


def test_rows(spark):
    rows = [(1, "same\ntext"), (1, "same\ntext"), (None, "same\ntext"), (2, None), (3, "🙂é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = fingerprints(docs).collect()
    assert sorted(r.n_chars for r in got) == [0, 2, 9, 9, 9]
    assert len({r.fingerprint for r in got if r.n_chars == 9}) == 1 and len({r.fingerprint for r in got}) == 3
    assert fingerprints(docs.limit(0)).count() == 0
