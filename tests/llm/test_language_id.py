"""Held-out accuracy, and odd rows."""

from fleetpulse.llm.language_id import document_languages, fit_prototypes, identify, keep_identified

SCHEMA = "doc_id long, text string, lang string, language string"


def test_held_out_accuracy(spark, sf_dir):
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    got = document_languages(spark, sf_dir).collect()
    assert sorted(r.doc_id for r in got) == sorted(lang)
    tested = [r for r in got if r.held_out and lang[r.doc_id]]
    assert 0.1 < len(tested) / len(got) < 0.3
    assert sum(r.lang_pred == lang[r.doc_id] for r in tested) / len(tested) > 0.97
    assert all(0 <= r.score <= 1 for r in got)


def test_odd_rows(spark):
    rows = [(1, "the cat sat on the mat", "en", "x"), (2, "der Hund und die Katze", "de", "x"), (3, "the", None, "x"),
            (4, None, "en", "x"), (5, "", "de", None), (6, "12 .. 3", "en", "x"), (None, "die Katze", None, "x"),
            (7, "the mat " * 40_000, None, "x"), (7, "the mat", None, "x"), (8, "你好", None, "x")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {(r.doc_id, r.language) for r in identify(docs, fit_prototypes(docs)).collect()}
    assert got >= {(1, "en"), (2, "de"), (3, "en"), (4, "und"), (5, "und"), (6, "und"), (None, "de"), (7, "en")}
    assert identify(docs.limit(0), fit_prototypes(docs)).count() == 0
    assert {r.language for r in identify(docs, fit_prototypes(docs.limit(0))).collect()} == {"und"}


def test_short_texts_are_kept(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_prototypes(docs)
    words = ["A.", "Avec.", "I", "Où?", "Ja.", "Quixotic", "Jazz", "Fjord", "Oxyd", "Yucca", "Kiwi", "Whiskyglas"]
    short = spark.createDataFrame([(i, word) for i, word in enumerate([*words, "12.", "", None])], "doc_id long, text string")
    assert {r.text for r in keep_identified(short, model).collect()} == set(words)
    letters = docs.where("text rlike '[A-Za-z]'")
    assert keep_identified(letters, model).count() == letters.count()
