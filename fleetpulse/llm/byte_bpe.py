"""Byte-level BPE encoding and decoding with a given rank table.

Texts are split into pieces, and each piece is merged on its own: contractions ('s 't 're 've 'm 'll
'd), runs of letters, of digits or of other characters, each with one space before it, and runs of
white space. No regular expression is involved. Code points are looked up in a table of character
classes, and a four-state automaton walks the classes of many texts at once: each class is a function
from state to state, functions compose, and composition is associative, so the walk is a blocked
scan over arrays. The states and neighbouring classes give every piece's start.

Token ids travel as little-endian unsigned 32-bit integers in a binary column, the layout that
training jobs read directly.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from fleetpulse.llm.common import map_texts, text_slices
from fleetpulse.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: New pieces whose ids a Python worker remembers before it forgets those unused since as many others.
CACHED_PIECES = 120_000
#: Bytes up to which a piece is merged by scanning all its neighbours.
SHORT_PIECE = 100

LETTER, NUMBER, OTHER, APOSTROPHE, SPACE, WHITE, END = range(7)
#: White space besides the ranges that Unicode calls separators.
CONTROL_SPACES = [9, 10, 11, 12, 13, 0x85]

#: States: after a letter, digit or wide space; after a space; inside other characters; after an
#: apostrophe that opened its piece. Only the last can begin a contraction.
PLAIN, SPACED, INSIDE, OPENED = range(4)
#: By class, the state that follows each state.
STEPS = {LETTER: [PLAIN] * 4, NUMBER: [PLAIN] * 4, WHITE: [PLAIN] * 4, END: [PLAIN] * 4, SPACE: [SPACED] * 4,
         OTHER: [INSIDE] * 4, APOSTROPHE: [OPENED, INSIDE, INSIDE, INSIDE]}


@lru_cache(1)
def class_table() -> np.ndarray:
    """The class of every code point."""
    first = "".join(unicodedata.category(chr(i))[0] for i in range(0x110000))
    kinds = np.frombuffer(first.encode(), np.uint8)
    table = np.full(0x110000, OTHER, np.uint8)
    for letter, kind in (("L", LETTER), ("N", NUMBER), ("Z", WHITE)):
        table[kinds == ord(letter)] = kind
    table[CONTROL_SPACES] = WHITE
    table[ord(" ")], table[ord("'")] = SPACE, APOSTROPHE
    return table


@lru_cache(1)
def transition_tables() -> tuple[np.ndarray, np.ndarray]:
    """A function of four states is a byte, two bits per state: (function of each class, composition)."""
    codes = np.array([sum(to << 2 * state for state, to in enumerate(STEPS[k])) for k in range(7)], np.uint8)
    first, then = np.arange(256)[:, None], np.arange(256)[None, :]
    both = sum(((then >> 2 * ((first >> 2 * state) & 3)) & 3) << 2 * state for state in range(4))
    return codes, both.astype(np.uint8).reshape(-1)


def scan_functions(steps: np.ndarray, width: int = 64) -> np.ndarray:
    """Running composition of transition functions: rows of ``width`` in step, then over the rows."""
    _, both = transition_tables()
    rows = -(-len(steps) // width)
    identity = sum(state << 2 * state for state in range(4))
    table = np.full(rows * width, identity, np.uint8)
    table[:len(steps)] = steps
    table = np.ascontiguousarray(table.reshape(rows, width).T)
    for i in range(1, width):
        table[i] = both[table[i - 1].astype(np.int64) << 8 | table[i]]
    if rows > 1:
        before = np.concatenate(([identity], scan_functions(table[-1], width)[:-1])).astype(np.int64) << 8
        for i in range(width):
            table[i] = both[before | table[i]]
    return table.T.reshape(-1)[:len(steps)]


def piece_starts(points: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Whether a piece starts at each code point; END marks the place after each text."""
    before, after = np.concatenate(([END], kinds[:-1])), np.concatenate((kinds[1:], [END]))
    group = np.array([LETTER, NUMBER, OTHER, OTHER, WHITE, WHITE, END], np.uint8)
    own, last, coming = group[kinds], group[before], group[after]
    # in white space only the last character before other text stands apart; a space there joins that text
    starts = np.where(own == WHITE, (last != WHITE) | ((coming != WHITE) & (coming != END)),
                      (own != last) & (before != SPACE))
    starts |= (own == END) | (last == END)
    codes, _ = transition_tables()
    opened = np.flatnonzero((scan_functions(codes[kinds]) & 3) == OPENED)
    opened = opened[opened + 2 < len(points)]
    one, two = points[opened + 1], points[opened + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.isin(one << 8 | two, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")]) & (two < 256)
    starts[opened[short | long] + 1] = False
    starts[opened[short] + 2] = True
    starts[opened[long] + 3] = True
    return starts


class Encoder:
    """Encodes and decodes with one rank table; remembers the ids of the pieces it has met."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.forget()
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = np.zeros(max(self.tokens) + 1, np.uint32)
        self.sizes[list(self.tokens)] = [len(token) for token in self.tokens.values()]

    def forget(self) -> None:
        """Free the remembered pieces."""
        self.known: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """The piece's ids: of all neighbours that form a token, the lowest rank merges first."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        return self._merge_short(piece) if len(piece) <= SHORT_PIECE else self._merge_long(piece)

    def _merge_short(self, piece: bytes) -> list[int]:
        """Keeps the ranks of all neighbours in a list, the fastest way for words."""
        rank_of, none = self.ranks.get, len(self.sizes)
        bounds = list(range(len(piece) + 1))
        pairs = [rank_of(piece[i:i + 2], none) for i in range(len(piece) - 1)]
        while pairs and (best := min(pairs)) < none:
            i = pairs.index(best)
            del pairs[i], bounds[i + 1]
            if i < len(pairs):
                pairs[i] = rank_of(piece[bounds[i]:bounds[i + 2]], none)
            if i:
                pairs[i - 1] = rank_of(piece[bounds[i - 1]:bounds[i + 1]], none)
        return [self.ranks[piece[a:b]] for a, b in zip(bounds, bounds[1:])]

    def _merge_long(self, piece: bytes) -> list[int]:
        """Keeps them in a heap, so that a piece of a million characters takes no quadratic time."""
        ranks, n = self.ranks, len(piece)
        after, before, alive = list(range(1, n + 2)), list(range(-1, n + 1)), [True] * n
        heap = [(ranks[pair], i, i + 2) for i in range(n - 1) if (pair := piece[i:i + 2]) in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, end = heapq.heappop(heap)
            middle = after[i]
            if not alive[i] or middle >= n or after[middle] != end:
                continue
            alive[middle], after[i], before[end] = False, end, i
            for start, stop in ((i, after[end] if end < n else 0), (before[i], end)):
                if start >= 0 and stop and (rank := ranks.get(piece[start:stop])) is not None:
                    heapq.heappush(heap, (rank, start, stop))
        return [ranks[piece[i:after[i]]] for i in range(n) if alive[i]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as little-endian unsigned 32-bit integers."""
        joined = "\n".join(texts) + "\n"
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(x) + 1 for x in texts]) - 1
        kinds = class_table()[points]
        kinds[ends] = END
        starts = np.flatnonzero(piece_starts(points, kinds))
        sizes = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
        offsets = (np.cumsum(sizes) - sizes)[starts].tolist()
        data, known, out, at = joined.encode(), self.known, [], 0
        for stop in np.searchsorted(starts, ends).tolist():
            ids = []
            for i in range(at, stop):
                piece = data[offsets[i]:offsets[i + 1]]
                if (found := known.get(piece)) is None:
                    if len(known) >= CACHED_PIECES:
                        self.earlier, self.known = known, {}
                        known = self.known
                    found = known[piece] = self.earlier.get(piece) or pack(f"<{len(x := self.merge(piece))}I", *x)
                ids.append(found)
            out.append(b"".join(ids))
            at = stop + 1
        return out

    def ends(self, ids: bytes) -> bytes:
        """The byte offset at which each token ends."""
        return np.cumsum(self.sizes[np.frombuffer(ids, "<u4")], dtype="<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(1)
def encoder_of(table: bytes) -> Encoder:
    """The encoder of a rank file's content: lines of a base64 token and its rank."""
    lines = (line.split() for line in table.splitlines() if line)
    return Encoder({base64.b64decode(token): int(rank) for token, rank in lines})


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """A rank file's content; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text", decode: bool = False) -> DataFrame:
    """(doc_id, token_ids, token_ends): each whole text's ids and the byte offset where each token ends.

    Both are little-endian unsigned 32-bit integers in a binary column; the offsets lead from any
    range of tokens back to its place in the text. With ``decode`` the column decoded follows, the bytes
    that the ids stand for, from the same worker (see ``decode_tokens``). Null and empty texts have no
    tokens; every row has its own result, repeated ones too. The rank table, under a megabyte for 50,000
    tokens, is sent to the executors once.
    """
    table = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(texts: list[str]) -> list[pa.Array]:
        encoder = encoder_of(table.value)
        ids = encoder.encode(texts)
        columns = [ids, map(encoder.ends, ids), *([map(encoder.decode, ids)] if decode else [])]
        return [pa.array(column, pa.binary()) for column in columns]

    return map_texts(docs, id_col, text_col, encode, "token_ids binary, token_ends binary" + ", decoded binary" * decode,
                     lambda: encoder_of(table.value).forget())


def decode_tokens(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` with the column decoded: the UTF-8 bytes of its token_ids (null: null)."""
    table = encoded.sparkSession.sparkContext.broadcast(ranks)
    column = encoded.columns.index("token_ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, column):
            ids = part.column(column).to_pylist()
            text = [None if x is None else encoder_of(table.value).decode(x) for x in ids]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(text, pa.binary())],
                                             names=[*part.schema.names, "decoded"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields, StructField("decoded", BinaryType())]))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text decoded from them."""
    return encode_texts(read_table(spark, data_dir, "documents"), read_ranks(), decode=True).select(
        "doc_id", F.expr("octet_length(token_ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
