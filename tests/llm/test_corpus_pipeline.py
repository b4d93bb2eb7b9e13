"""Each stage's decisions on a small corpus, and the whole run."""

import random

from corpus_pipeline import STAGES, run

CHANCE = random.Random(6)
SYLLABLES = {"en": "the ing and tion er ly sh th ou ea".split(), "de": "der sch ung ein ich äu ß keit tz ge".split()}


def text(lang, words=80):
    return " ".join("".join(CHANCE.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def test_stages(spark, tmp_path):
    rows = [(i, text(lang := CHANCE.choice(["en", "de"])), lang, "s", 1) for i in range(40)]
    item = text("en", 30)
    near = rows[3][1].split()
    near[10] = "changed"
    rows += [(100, rows[0][1] + " ", "en", "s", 1), (101, rows[0][1].replace(" ", "\n"), None, None, None),
             (102, " ".join(near), "en", "s", 1), (103, item + " more", "en", "s", 1), (104, text("en", 900) + " " + item, "en", "s", 1),
             (105, None, "en", "s", 1), (106, "123 ... 456", "de", "s", 1), (107, "ஆஇஈ உஊஎ " * 9, None, "s", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, kept = docs.columns, [{r[0] for r in rows}]
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == columns, name
        kept.append({r.doc_id for r in docs.collect()})
    assert [a - b for a, b in zip(kept, kept[1:])] == [{105, 106, 107}, {0, 101}, {102}, {103}]
    result = run(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.text for r in result} == {r[0]: r[1] for r in rows if r[0] in kept[-1]}
    assert all(len(r.token_ids) == 4 * r.n_tokens for r in result)


def test_empty_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int")
    for name, stage in STAGES[:3]:
        assert stage(spark, docs, "").count() == 0, name
