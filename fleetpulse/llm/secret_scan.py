"""Finds credentials in texts: by fixed patterns, and by formats learned from known credentials.

The patterns give three kinds of span: ``assign`` (a value set for a password, secret, token or
API key), ``access`` (an access key id that starts with AKIA) and ``hex`` (a long run of
hexadecimal digits).

Their values, or any labelled credentials, teach a fourth kind, ``format``. The values of each label form a
prefix tree whose arcs are character classes. States whose continuations don't differ
significantly are merged, which turns the tree into a small probabilistic automaton: a grammar of what
these credentials look like. Every other long token of a text is scored by how much likelier one of the
automata makes it than ordinary words, names and numbers do.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import defaultdict, deque
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetpulse.llm.common import map_texts
from fleetpulse.sources.tables import read_table

# Keyword letters match in either case, ASCII only; the value is group 2.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
KEYWORDS = "password passwd secret token apikey api_key".split()
#: Least characters of an assigned value, and of an access key id. A shorter match is dropped as a whole.
LEAST_ASSIGN, LEAST_ACCESS = 12, 18
KINDS = ["assign", "access", "hex", "format"]

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: Credentials of each kind that the grammar is learned from, at most.
TRAINING_VALUES = 400
#: Parts in which the values of one kind are first thinned out, so that no task ranks all of them.
SHARES = 64
#: Bits by which a whole candidate must fit a grammar better than ordinary tokens.
LEAST_FIT = 3.0


def pattern_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind's place, end, value) of the fixed patterns, in order; per kind, matches don't overlap."""
    found, lowered = [], text.lower()
    if any(word in lowered for word in KEYWORDS):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGN]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def symbol(char: str) -> str:
    """Classes of characters: digits, letters that are hexadecimal digits or not, by case, and signs."""
    if char.isdigit():
        return "0"
    if char.isalpha():
        return ("a" if char in "abcdef" else "z") if char.islower() else ("A" if char in "ABCDEF" else "Z")
    return char


#: Characters of each class, over which its probability is spread.
CLASS_SIZE = {"0": 10, "a": 6, "z": 20, "A": 6, "Z": 20}
#: How often ordinary tokens use the classes: words, words in capitals, numbers. The share of letters a to f is
#: that of running text. Any sign has the share SIGN.
ORDINARY = [{"0": 0.02, "a": 0.28, "z": 0.64, "A": 0.01, "Z": 0.03},
            {"0": 0.02, "a": 0.01, "z": 0.03, "A": 0.28, "Z": 0.64},
            {"0": 0.9, "a": 0.01, "z": 0.03, "A": 0.01, "Z": 0.03}]
SIGN = 0.02
#: Chance that a token changes from one of these to another after any character, as in user_4711 or getURL.
CHANGE = 0.05
#: Weight of a class that a state of a grammar has never seen, against its visits.
UNSEEN = 0.5


def ordinary_bits(classes: str) -> float:
    """Log2 of the chance that an ordinary token, which may change its style on the way, has these classes."""
    chances, bits = [1 / len(ORDINARY)] * len(ORDINARY), 0.0
    for c in classes:
        chances = [x * style.get(c, SIGN) for x, style in zip(chances, ORDINARY, strict=True)]
        total = sum(chances)
        bits += math.log2(total)
        chances = [(1 - CHANGE) * x / total + CHANGE / len(ORDINARY) for x in chances]
    return bits


class Grammar:
    """A probabilistic automaton over character classes, learned by merging prefix-tree states."""

    def __init__(self, values: list[str], doubt: float = 0.05):
        self.bound = math.sqrt(0.5 * math.log(2 / doubt))
        self.visits, self.ends, self.arcs = [0], [0], [{}]  # arcs: class -> [state, times taken]
        for value in values:
            self._add(value)
        self._merge_states()

    def _add(self, value: str) -> None:
        state = 0
        self.visits[0] += 1
        for c in map(symbol, value):
            if c not in self.arcs[state]:
                self.arcs[state][c] = [len(self.visits), 0]
                self.visits.append(0), self.ends.append(0), self.arcs.append({})
            arc = self.arcs[state][c]
            arc[1] += 1
            state = arc[0]
            self.visits[state] += 1
        self.ends[state] += 1

    def _differ(self, f1: int, n1: int, f2: int, n2: int) -> bool:
        """Hoeffding's bound: whether two observed shares are too far apart for one probability."""
        return abs(f1 / n1 - f2 / n2) > self.bound * (1 / math.sqrt(n1) + 1 / math.sqrt(n2))

    def _compatible(self, a: int, b: int) -> bool:
        pending = [(a, b)]
        while pending:
            a, b = pending.pop()
            n, m = self.visits[a], self.visits[b]
            if not n or not m:
                continue
            if self._differ(self.ends[a], n, self.ends[b], m):
                return False
            for c in self.arcs[a].keys() | self.arcs[b].keys():
                (to, f), (other, g) = self.arcs[a].get(c, (None, 0)), self.arcs[b].get(c, (None, 0))
                if self._differ(f, n, g, m):
                    return False
                if to is not None and other is not None:
                    pending.append((to, other))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a subtree to the states it coincides with."""
        pending = [(into, tree)]
        while pending:
            into, tree = pending.pop()
            self.visits[into] += self.visits[tree]
            self.ends[into] += self.ends[tree]
            for c, (to, n) in self.arcs[tree].items():
                if c in self.arcs[into]:
                    self.arcs[into][c][1] += n
                    pending.append((self.arcs[into][c][0], to))
                else:
                    self.arcs[into][c] = [to, n]

    def _merge_states(self) -> None:
        """Settle states breadth first: each joins the first settled state it is compatible with."""
        settled, coming = [0], deque((0, c) for c in sorted(self.arcs[0]))
        while coming:
            source, c = coming.popleft()
            state = self.arcs[source][c][0]
            if state in settled:
                continue
            match = next((s for s in settled if self._compatible(s, state)), None)
            if match is None:
                settled.append(state)
                coming.extend((state, x) for x in sorted(self.arcs[state]))
            else:
                self.arcs[source][c][0] = match
                self._fold(match, state)
                coming.extend((s, x) for s in settled for x in sorted(self.arcs[s]) if self.arcs[s][x][0] not in settled)
        self.states = settled

    def fit(self, value: str) -> float:
        """Bits by which the value fits the grammar better than ordinary tokens.

        A class that a state hasn't seen has a small chance there, and the value goes on from where the class first leads.
        """
        classes = "".join(map(symbol, value))
        state, bits = 0, -ordinary_bits(classes)
        for c in classes:
            arc = self.arcs[state].get(c)
            bits += math.log2((arc[1] if arc else UNSEEN) / (self.visits[state] + UNSEEN))
            state = (arc or self.arcs[0].get(c) or [state])[0]
        return bits


def scan(text: str, grammars: list[Grammar], least_fit: float = LEAST_FIT) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every span by start, then kind.

    Learned spans never overlap the patterns', and have a letter or digit.
    """
    found = pattern_spans(text)
    if grammars:
        starts = [start for start, *_ in found]
        reached = [0, *accumulate((end for _, _, end, _ in found), max)]  # by the first n spans
        found += [(m.start(), 3, m.end(), m[0]) for m in CANDIDATE.finditer(text)
                  if any(c.isalnum() for c in m[0]) and reached[bisect_left(starts, m.end())] <= m.start()
                  and any(grammar.fit(m[0]) >= least_fit for grammar in grammars)]
    return [(start, KINDS[kind], end) for start, kind, end, _ in sorted(found)]


def known_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      per_kind: int = TRAINING_VALUES) -> DataFrame:
    """(kind, value): up to ``per_kind`` distinct values of each fixed pattern, chosen by hash."""
    def values(texts: list[str]) -> list[pa.Array]:
        found = [[{"kind": KINDS[kind], "value": value} for _, kind, _, value in pattern_spans(text)] for text in texts]
        return [pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())])))]

    found = (map_texts(docs, id_col, text_col, values, "found array<struct<kind:string,value:string>>")
             .select(F.explode("found").alias("found")).select("found.*").distinct())
    # a value among the first of its kind is also among the first of its share of the kind
    found = found.withColumn("share", F.pmod(F.xxhash64("value"), F.lit(SHARES)))
    for group in (["kind", "share"], ["kind"]):
        by_hash = Window.partitionBy(*group).orderBy(F.xxhash64("value"), "value")
        found = found.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= per_kind)
    return found.select("kind", "value")


def find_secrets(docs: DataFrame, labelled: DataFrame | None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, spans): every credential of every whole text, as structs of kind, start and end.

    ``labelled`` has the columns kind and value: credentials of each kind to learn its format from, a bounded
    table such as that of ``known_credentials``; None or no rows leave the fixed patterns. Null and empty values
    are skipped. Offsets count code points, the end is exclusive. Null and empty texts have no spans, and rows
    that repeat an id each get their own.
    """
    values = defaultdict(list)
    for row in labelled.select("kind", "value").collect() if labelled is not None else []:
        if row.value:
            values[row.kind].append(row.value)
    grammars = docs.sparkSession.sparkContext.broadcast([Grammar(sorted(known)) for known in values.values()])

    def spans(texts: list[str]) -> list[pa.Array]:
        found = [[{"kind": k, "start": a, "end": b} for a, k, b in scan(text, grammars.value)] for text in texts]
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return [pa.array(found, pa.list_(kind))]

    return map_texts(docs, id_col, text_col, spans, "spans array<struct<kind:string,start:int,end:int>>")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's credentials: counts per pattern, a digest of the patterns' spans, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = find_secrets(docs, known_credentials(docs))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "format")
    return found.select("doc_id", of("assign"), of("access"), of("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
