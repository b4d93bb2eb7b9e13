"""Benchmark matches against a search of every window at every position."""

import hashlib
import random
import re

from fleetpulse.llm.decontaminate import Items, benchmark_contamination, contamination, find_items

CHANCE = random.Random(2)


def words(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(docs, items):
    windows = {}
    for item_id, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 12) if own else 0):
            windows.setdefault(tuple(own[i:i + 13]), set()).add(str(item_id))
    sizes, out = {len(w) for w in windows}, []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                if (w := tuple(own[i:i + size])) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[w]
        out.append((doc_id, len(own), len(hit), ",".join(sorted(found)), bool(hit) and 20 * len(hit) >= len(own)))
    return sorted(out, key=str)


def got(frame):
    return sorted(((r.doc_id, r.n_words, r.n_hit, ",".join(r["items"]), r.contaminated) for r in frame.collect()), key=str)


def test_every_window_is_found(spark):
    pool = [f"w{i}" for i in range(12)] + ["the"] * 6 + ["Été"]
    items = [(i, " ".join(CHANCE.choices(pool, k=n))) for i, n in enumerate([1, 2, 5, 13, 14, 30, 60, 60])]
    items += [(20, None), (21, ""), (22, "..."), (5, "rare words only here")]
    docs = [(None, None), (1, ""), (2, "the"), (3, "the. " * 20_000), (4, items[6][1]), (4, items[6][1])]
    for i in range(60):
        text = CHANCE.choices(pool, k=CHANCE.randrange(80))
        source = words(items[CHANCE.randrange(8)][1])
        at = CHANCE.randrange(len(source))
        docs.append((10 + i, ", ".join(text[:40] + source[at:at + CHANCE.randrange(40)] + text[40:]).upper()))
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, item string, matches int").repartition(3)
    bench = spark.createDataFrame(items, "item_id int, text string")
    assert got(contamination(find_items(frame, bench))) == expected(docs, items)
    assert got(contamination(find_items(frame, bench, block_chars=300))) == expected(docs, items)
    assert find_items(frame.limit(0), bench).count() == 0
    assert got(contamination(find_items(frame, bench.limit(0)))) == expected(docs, [])


def test_proximity(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi"
    docs = [(1, "x " + item.replace("eta theta", "eta or theta") + " y"), (2, "alpha and omega")]
    rows = find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id int, text string"))
    found = {r.doc_id: r.matches for r in rows.collect()}
    assert found[2] == [] and found[1] and all(m.item_id == "7" and not m.exact for m in found[1])


def near_places(text, item, start, size):
    """Places in the item that lie in a window of which four fifths stand within three words of their places."""
    near = [any(0 <= start + i + d < len(text) and text[start + i + d] == item[i] for d in range(-3, 4)) for i in range(len(item))]
    return {i + j for i in range(len(item) - size + 1) if sum(near[i:i + size]) >= 0.8 * size for j in range(size)}


def test_near_windows_against_a_direct_search():
    seen = 0
    for _ in range(2000):
        item = [f"v{CHANCE.randrange(40)}" for _ in range(CHANCE.choice([2, 5, 13, 20, 40]))]
        text = [f"v{CHANCE.randrange(40)}" for _ in range(CHANCE.randrange(30))] + item[CHANCE.randrange(len(item)):]
        for _ in range(CHANCE.randrange(4)):
            text[CHANCE.randrange(len(text))] = "other"
        start = CHANCE.randrange(-len(item), len(text))
        items = Items([" ".join(item)], 13)
        size = min(13, len(item))
        found = items.compare(items.numbers(" ".join(text)), 0, start)
        places = {i for i in near_places(text, item, start, size) if 0 <= start + i < len(text)}
        assert {i - start for _, a, b, _ in found for i in range(a, b)} <= places
        if not any(exact for *_, exact in found):
            assert {i - start for _, a, b, _ in found for i in range(a, b)} == places
            seen += bool(places)
    assert seen > 50


def test_edited_passage_of_a_long_item(spark):
    """A changed word that isn't one of the window's rarest leaves a near match."""
    item = [f"rare{i}" if i % 5 == 0 else f"common{i}" for i in range(60)]
    rows = [(-1, " ".join(w for w in reversed(item) if w.startswith("common")) * 20)]
    for at in range(0, 48, 6):
        passage = item[at:at + 13]
        passage[next(i for i in range(4, 13) if passage[i].startswith("common"))] = "changed"
        rows.append((at, " ".join(["some", "text", *passage, "and", "more"])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_items(docs, spark.createDataFrame([(7, " ".join(item))], "item_id int, text string")).collect()
    assert len(found) == len(rows)
    assert all(any(m.start <= 2 and m.end >= 15 and not m.exact for m in r.matches) for r in found if r.doc_id >= 0)


def test_whole_table(spark, sf_dir):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{sf_dir}/{t}.parquet").select(k, "text").collect()]
                   for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    want = [(d, n, h, len(i.split(",")) if i else 0, hashlib.sha256(i.encode()).hexdigest(), c) for d, n, h, i, c in expected(docs, items)]
    assert sorted((tuple(r) for r in benchmark_contamination(spark, sf_dir).collect()), key=str) == sorted(want, key=str)
    assert any(x[-1] for x in want)
