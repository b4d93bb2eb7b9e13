"""The manifest against a plain recursive tree, with rows changed after it was made."""

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from fleetpulse.llm.merkle import build_manifest, check_rows, row_digest

SCHEMA = "row int, digest string, lang string, tree string"


def digest_of(text):
    return sha256(text.encode()).hexdigest()


def leaf(values):
    return digest_of("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def paths(digests, arity):
    """(top digest, the (before, after) steps of each digest)."""
    if len(digests) == 1:
        return digests[0], [[]]
    runs = [digests[i:i + arity] for i in range(0, len(digests), arity)]
    top, above = paths([digest_of("".join(run)) for run in runs], arity)
    return top, [[("".join(run[:j]), "".join(run[j + 1:])), *above[i]] for i, run in enumerate(runs) for j in range(len(run))]


def expected(rows, changed, arity):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups[row[2]].append(row)
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {name: paths([leaf(r) for r in groups[name]], arity) for name in names}
    root, above = paths([trees[name][0] for name in names], arity)
    out = {}
    for name, upper in zip(names, above):
        for row, path in zip(groups[name], trees[name][1]):
            folded = leaf(changed.get(row[0], row))
            for before, after in path + upper:
                folded = digest_of(before + folded + after)
            out.setdefault(row[0], (leaf(row), trees[name][0], root, digest_of("".join(a + b for a, b in path + upper)), folded, folded == root))
    return out


def checked(spark, rows, changed, arity):
    digest = row_digest(F.col("row"), F.col("digest"), F.col("lang"), F.col("tree"))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    manifest = build_manifest(docs, "row", digest, F.col("lang"), arity)
    now = spark.createDataFrame([changed.get(r[0], r) for r in rows], SCHEMA)
    return check_rows(now, "row", digest, manifest, arity).collect()


def test_rows_and_proofs(spark):
    rows = [(i, f"text {i} é", "en" if i % 3 else "de", None) for i in range(170)]
    rows += [(500, None, None, None), (501, "x" * 100_000, "Ω", "a"), (502, "", "z", "b"), (None, "no id", "en", "c")]
    changed = {i: (i, f"text {i} É", "en" if i % 3 else "de", None) for i in (0, 7, 169)}
    for arity in (8, 2):
        got = checked(spark, rows, changed, arity)
        assert {r.row_id: tuple(r)[1:] for r in got} == expected(rows, changed, arity)
        assert sorted(r.row_id for r in got if not r.verified) == [0, 7, 169]


def test_repeated_rows(spark):
    rows = [(1, "same", "en", None)] * 3 + [(2, "one", "en", None), (2, "other", "en", None), (3, "x", "en", None)]
    got = checked(spark, rows, {}, 8)
    assert len(got) == 6 and sorted((r.row_id, r.verified) for r in got) == [(1, True)] * 3 + [(2, False), (2, True), (3, True)]


def test_one_row_none_and_unknown_rows(spark):
    assert [r.verified for r in checked(spark, [(1, "a", None, None)], {}, 8)] == [True]
    assert checked(spark, [], {}, 8) == []
    digest = row_digest(F.col("row"), F.col("digest"))
    manifest = build_manifest(spark.createDataFrame([(1, "a", "", "")], SCHEMA), "row", digest)
    found = check_rows(spark.createDataFrame([(1, "a", "", ""), (9, "a", "", "")], SCHEMA), "row", digest, manifest).collect()
    assert sorted((r.row_id, r.verified, r.root is None) for r in found) == [(1, True, False), (9, False, True)]
