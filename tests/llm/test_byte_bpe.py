"""Token ids against the public tokenizer library, and exact round trips."""

import hashlib
import random

import pytest
import tiktoken

from fleetpulse.llm.byte_bpe import decode_tokens, encode_texts, encoder_of, read_ranks, token_digests

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = ["", " ", "  ", "'", "'s", "''s", " 's", "x's'll've're'd'm't", "'sea", "'really", "'r", "'l", "\t's", "a'S",
       "don't  stop\n\n now", "a  b", "a \n b\n", " x   y　", "12a3 4 ½²", "naïve Ünï 你好 🙂🙂", "é",
       "<|endoftext|>", "\x00\x1c\x85 a", "  '  's", "!'s", "1's", "a" * 5000, " " * 3000 + "b", "'" * 999, "ab'll"]


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=encoder_of(read_ranks()).ranks, special_tokens={})


def ids(data):
    return [int.from_bytes(data[i:i + 4], "little") for i in range(0, len(data), 4)]


def test_ids_equal_the_library(library):
    chance = random.Random(5)
    texts = ODD + ["".join(chance.choices("'stmdrevlx  \n\t.,1é你🙂", k=chance.randrange(60))) for _ in range(4000)]
    encoder = encoder_of(read_ranks())
    for text, got in zip(texts, encoder.encode(texts), strict=True):
        assert ids(got) == library.encode_ordinary(text), repr(text)
        assert encoder.decode(got) == text.encode()


def test_rows_and_offsets(spark):
    rows = [(i, text, "x") for i, text in enumerate(ODD)] + [(None, None, "x"), (3, "twice", None), (3, "twice", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string").repartition(3)
    got = decode_tokens(encode_texts(docs, read_ranks()), read_ranks()).collect()
    assert sorted(((r.doc_id, r.decoded.decode()) for r in got), key=str) == sorted(((d, t or "") for d, t, _ in rows), key=str)
    for r in got:
        assert len(r.token_ends) == len(r.token_ids) and (not r.token_ends or ids(r.token_ends)[-1] == len(r.decoded))
    assert encode_texts(docs.limit(0), read_ranks()).count() == 0


def test_whole_table(spark, sf_dir, library):
    text = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    got = token_digests(spark, sf_dir).collect()
    assert sorted(r.doc_id for r in got) == sorted(text)
    for r in got:
        want = library.encode_ordinary(text[r.doc_id])
        assert r.n_tokens == len(want)
        assert r.ids_sha256 == hashlib.sha256(b"".join(x.to_bytes(4, "little") for x in want)).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text[r.doc_id].encode()).hexdigest()
