"""Fingerprints of texts as Merkle trees over paragraphs and sections.

A paragraph is a line of the text. A section is a run of paragraphs: it ends with an empty line, or where a
paragraph's digest says so (one in sixteen), so that an edit moves no border but its own. A section's digest
covers its paragraphs' digests, and the root covers the sections'. Equal roots mean equal texts. Where roots
differ, only branches with differing digests need a look, and they lead to the edited paragraphs.

A fingerprint is one string: the root, then the sections, each with its digest and its paragraphs. Every paragraph
carries its digest and four characters for each phrase of up to four words (one in short texts). Phrases show how alike two texts are
when hardly a paragraph is left unchanged. The string is about a fifth as long as its text.

All functions are column expressions of SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of a digest that a fingerprint keeps of each paragraph and section; the root is kept whole.
SHORT = 8
#: A word of up to 24 characters; longer ones are cut, for writing without spaces.
WORD = r"\S{1,24}+"
#: Up to four words.
PHRASE = rf"{WORD}(?:\s++{WORD}){{0,3}}+"
#: Characters below which a text's phrases are single words: four would leave nothing to compare.
FEW_CHARACTERS = 100


def _with(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function(value)``, with the value computed once however often the function uses it."""
    return F.get(F.transform(F.array(value), function), F.lit(0))


def _phrases(line: Column, pattern: Column) -> Column:
    """Three bytes for each phrase, in base 64."""
    digest = F.transform(F.regexp_extract_all(line, pattern, F.lit(0)),
                         lambda x: F.lpad(F.hex(F.pmod(F.xxhash64(x), F.lit(1 << 24))), 6, "0"))
    return F.translate(F.base64(F.unhex(F.array_join(digest, ""))), "\r\n", "")


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; null counts as empty."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    pattern = F.when(F.length(text) < FEW_CHARACTERS, WORD).otherwise(PHRASE)
    paragraphs = F.transform(lines, lambda line: F.struct(F.sha2(line, 256).alias("digest"), _phrases(line, pattern).alias("phrases"),
                                                          (F.trim(line) == "").alias("blank")))

    def whole(found: Column) -> Column:
        def sections(part: Callable[[Column], Column]) -> Column:
            ends = lambda p: F.when(p["blank"] | p["digest"].startswith("0"), ";").otherwise(",")
            return F.split(F.array_join(F.transform(found, lambda p: F.concat(part(p), ends(p))), ""), ";", -1)

        digests = F.transform(sections(lambda p: p["digest"]), lambda x: F.sha2(x, 256))
        bodies = sections(lambda p: F.concat(F.substring(p["digest"], 1, SHORT), p["phrases"]))
        return _with(digests, lambda d: F.concat_ws(";", F.sha2(F.array_join(d, ""), 256), F.zip_with(
            d, bodies, lambda digest, body: F.concat(F.substring(digest, 1, SHORT), F.lit(":"), body))))

    return _with(paragraphs, whole)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_chars, fingerprint) of every row of ``docs``, repeated ones too.

    n_chars counts code points. A null text has the fingerprint of an empty one; an empty table gives no rows.
    """
    return docs.select(F.col(id_col).alias("doc_id"), F.length(F.coalesce(text_col, F.lit(""))).cast("long").alias("n_chars"),
                       fingerprint(F.col(text_col)).alias("fingerprint"))


def _root(print_: Column) -> Column:
    return F.substring(print_, 1, 64)


def _phrase_set(print_: Column) -> Column:
    paragraphs = F.regexp_extract_all(print_, F.lit(r"(?<=[:,])[0-9a-f]{8}([^,;]*)"), F.lit(1))
    return F.array_distinct(F.regexp_extract_all(F.array_join(paragraphs, ""), F.lit(".{4}"), F.lit(0)))


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprinted texts are, from 0 to 1: the part of their distinct phrases that both have.

    Equal texts give 1, texts without a common phrase 0.
    """
    def compare(sets: Column) -> Column:
        both = F.size(F.array_intersect(sets["one"], sets["other"]))
        return F.coalesce(F.try_divide(F.lit(2.0) * both, F.size(sets["one"]) + F.size(sets["other"])), F.lit(0.0))

    return F.when(_root(one) == _root(other), F.lit(1.0)).otherwise(
        _with(F.struct(_phrase_set(one).alias("one"), _phrase_set(other).alias("other")), compare))


def changed_paragraphs(old: Column, new: Column) -> Column:
    """array<struct<section int, paragraph int>>: where the new text has paragraphs that the old one lacks.

    Both count from 1, the paragraph within its section. Sections with equal digests are passed over.
    """
    sections = lambda print_: F.slice(F.split(print_, ";"), 2, 1 << 30)
    paragraphs = lambda section: F.filter(F.split(F.substring(section, SHORT + 2, 1 << 30), ","), lambda p: p != "")

    def compare(known: Column) -> Column:
        held = F.flatten(F.transform(known["sections"], paragraphs))
        return _with(held, lambda held: F.flatten(F.transform(sections(new), lambda section, i: F.when(
            F.array_contains(known["sections"], section), F.array().cast("array<struct<section:int,paragraph:int>>"))
            .otherwise(F.filter(F.transform(paragraphs(section), lambda p, j: F.when(~F.array_contains(held, p), F.struct(
                (i + 1).alias("section"), (j + 1).alias("paragraph")))), lambda x: x.isNotNull())))))

    return F.when(_root(old) == _root(new), F.array().cast("array<struct<section:int,paragraph:int>>")).otherwise(
        _with(F.struct(sections(old).alias("sections")), compare))
