"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. A trigram binds the vectors of its letters: the
first rotated by two places, the second by one, the third as it is, multiplied element by element.
A text's profile bundles (adds) its trigram vectors, and a language's prototype bundles the
profiles of its labelled texts. A text gets the language whose prototype has the largest cosine with
its profile.

The dot product of a bundle with a prototype is the sum of its trigrams' own products, so these
are worked out once per trigram and a text costs a few look-ups per distinct trigram. The length
of a text's profile follows from its trigram counts, as random vectors are close to orthogonal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.common import map_texts, text_slices
from fleetpulse.session import ship_package
from fleetpulse.sources.tables import read_table

DIMENSIONS = 2048
#: Labelled texts per language that a model is fitted on, about; fewer if there are fewer.
TRAINING_TEXTS = 3000
UNDETERMINED = "und"
#: Twice the spread of the cosine between a random vector and a prototype.
LEAST_SCORE = 2 / DIMENSIONS ** 0.5
#: Trigrams from which a text in a known language is sure to score above chance; a few rare ones can score nothing.
TELLING_TRIGRAMS = 50
KNOWN_TRIGRAMS = 200_000


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct trigrams of a text's lower-cased letters and their counts.

    Anything else separates words and stands as one space; a trigram packs three code points of
    21 bits each. A text without letters has none.
    """
    words = "".join(c if c.isalpha() else " " for c in text.lower()) if not text.isascii() else text.lower().translate(ASCII)
    points = np.frombuffer(f" {' '.join(words.split())} ".encode("utf-32-le"), np.uint32).astype(np.int64)
    if len(points) < 3:
        return np.array([], np.int64), np.array([], np.int64)
    return np.unique(points[:-2] << 42 | points[1:-1] << 21 | points[2:], return_counts=True)


ASCII = {i: " " for i in range(128) if not chr(i).isalpha()}


class Letters:
    """Random vectors of letters, the same in every process, and the trigrams bound from them."""

    def __init__(self, dimensions: int):
        self.dimensions = dimensions
        self.known: dict[int, np.ndarray] = {}

    def letter(self, point: int) -> np.ndarray:
        if point not in self.known:
            bits = np.random.default_rng(point).integers(0, 2, self.dimensions, np.int8)
            self.known[point] = 2 * bits - 1
        return self.known[point]

    def bind(self, trigram: int) -> np.ndarray:
        first, second, third = trigram >> 42, trigram >> 21 & 0x1FFFFF, trigram & 0x1FFFFF
        return np.roll(self.letter(first), 2) * np.roll(self.letter(second), 1) * self.letter(third)


class Prototypes:
    """Unit-length prototypes of languages; remembers each trigram's products with them."""

    def __init__(self, languages: list[str], vectors: np.ndarray):
        self.languages, self.dimensions = languages, vectors.shape[1]
        self.vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k in ("languages", "dimensions", "vectors")}

    def products(self, found: list[int]) -> np.ndarray:
        if not hasattr(self, "known") or len(self.known) > KNOWN_TRIGRAMS:
            self.known, self.letters = {}, Letters(self.dimensions)
        known = self.known
        for trigram in found:
            if trigram not in known:
                known[trigram] = self.vectors @ self.letters.bind(trigram)
        return np.array([known[trigram] for trigram in found])

    def predict(self, text: str) -> tuple[str, float]:
        """The language and the cosine (0 to 1); ``und`` and 0 for a text without letters."""
        found, counts = trigrams(text)
        if not len(found) or not self.languages:
            return UNDETERMINED, 0.0
        cosines = counts @ self.products(found.tolist()) / np.sqrt(self.dimensions * float(counts @ counts))
        best = int(np.argmax(cosines))
        return self.languages[best], float(np.clip(cosines[best], 0, 1))


def fit_prototypes(docs: DataFrame, label_col: str = "lang", text_col: str = "text",
                   texts_per_label: int = TRAINING_TEXTS, dimensions: int = DIMENSIONS) -> Prototypes:
    """Prototypes of the languages named in ``label_col``; null labels and texts teach nothing.

    Fitted on a sample of about ``texts_per_label`` texts of each language. Tasks send one partial
    bundle per language, and the bundles are added up on the executors.
    """
    spark = docs.sparkSession
    ship_package(spark)
    labelled = docs.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(label_col).cast("string").alias("label"), F.col(text_col).alias("text"))
    sizes = {r.label: r.texts for r in labelled.groupBy("label").agg(F.count("*").alias("texts")).collect()}
    sample = labelled.sampleBy("label", {k: min(1.0, texts_per_label / n) for k, n in sizes.items()}, seed=7)

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, counts = Letters(dimensions), {}
        for part in text_slices(batches):
            for label, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                own = counts.setdefault(label, {})
                for trigram, n in zip(*(x.tolist() for x in trigrams(text)), strict=True):
                    own[trigram] = own.get(trigram, 0) + n
        for label, own in counts.items():
            total = np.zeros(dimensions, np.int64)
            for trigram, n in own.items():
                total += n * letters.bind(trigram).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([label]), pa.array([total])], names=["label", "bundle"])

    sums = (sample.mapInArrow(bundle, "label string, bundle array<bigint>")
            .select("label", F.posexplode("bundle").alias("place", "value"))
            .groupBy("label", "place").agg(F.sum("value").alias("value"))
            .groupBy("label").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("bundle"))
            .select("label", "bundle.value").orderBy("label").collect())
    vectors = np.array([r["value"] for r in sums], float).reshape(len(sums), dimensions)
    return Prototypes([r.label for r in sums], vectors)


def identify(docs: DataFrame, model: Prototypes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, language, score) of every row, from its whole text; ``und`` and 0 without letters."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: list[str]) -> list[pa.Array]:
        found = [sent.value.predict(text) for text in texts]
        return [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]

    return map_texts(docs, id_col, text_col, predict, "language string, score double")


def keep_identified(docs: DataFrame, model: Prototypes, text_col: str = "text", least: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the model's languages, all columns as they were.

    Rejects texts without letters, and texts no closer to any language than chance. A text of fewer than
    ``TELLING_TRIGRAMS`` trigrams can score that low in its own language too, so it only needs letters.
    """
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    column = docs.columns.index(text_col)

    def identified(text: str) -> bool:
        language, score = sent.value.predict(text)
        return language != UNDETERMINED and (score >= least or trigrams(text)[1].sum() < TELLING_TRIGRAMS)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, column):
            yield part.filter(pa.array([identified(text or "") for text in part.column(column).to_pylist()], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is one of the fifth that models are tested on and never learn from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language, and whether it was held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_prototypes(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                                        F.col("language").alias("lang_pred"), "score")
