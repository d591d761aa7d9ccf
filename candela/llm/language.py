"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of ones and minus ones. A run of three
letters is bound into one vector: the product of the letters' vectors, each
rotated by its place. The sum of a text's runs is its profile, the sum of a
language's texts is its prototype, and the nearest prototype by cosine is a
text's language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.staging import stage, text_session

#: Components of a vector, letters with vectors of their own (others share
#: them), and letters in a run.
SIZE = 512
LETTERS = 1 << 12
RUN = 3

#: Runs that are bound at once, and characters of a long text read at once.
HELD_RUNS = 2048
HELD_CHARACTERS = 1 << 20

#: Documents of each language that a model learns from, about.
DOCUMENTS_PER_LANGUAGE = 4_000

UNDETERMINED = "und"


@cache
def _letter_vectors() -> list[np.ndarray]:
    """The letters' vectors for each place in a run."""
    vectors = np.random.default_rng(20_11).integers(0, 2, (LETTERS, SIZE), np.int8) * 2 - 1
    return [np.roll(vectors, place, axis=1) for place in range(RUN)]


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _runs(text: str) -> np.ndarray:
    """Runs of three letters of the words, as numbers. A word's edges count as
    a letter of their own; words are runs of letters."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    letter = _is_letter()[points]
    symbols = np.zeros(len(points) + 2, np.int64)
    symbols[1:-1] = np.where(letter, 1 + points % (LETTERS - 1), 0)
    symbols = symbols[np.concatenate([[True], (symbols[1:] > 0) | (symbols[:-1] > 0)])]
    runs = (symbols[:-2] * LETTERS + symbols[1:-1]) * LETTERS + symbols[2:]
    return runs[symbols[1:-1] > 0]


def profile(text: str | None) -> np.ndarray | None:
    """A text's profile, of length 1; null if it has no letter."""
    runs = np.zeros(0, np.int64)
    counts = np.zeros(0, np.int64)
    for start in range(0, len(text or ""), HELD_CHARACTERS):
        more, n = np.unique(_runs(text[start:start + HELD_CHARACTERS]), return_counts=True)
        if start:
            more, at = np.unique(np.concatenate([runs, more]), return_inverse=True)
            n = np.bincount(at, np.concatenate([counts, n]))
        runs, counts = more, n
    if not len(runs):
        return None
    first, second, third = _letter_vectors()
    total = np.zeros(SIZE, np.float32)
    # Frequent runs say little more than rare ones.
    weights = np.sqrt(counts).astype(np.float32)
    for start in range(0, len(runs), HELD_RUNS):
        some = runs[start:start + HELD_RUNS]
        bound = first[some // LETTERS**2] * second[some // LETTERS % LETTERS]
        bound *= third[some % LETTERS]
        total += weights[start:start + HELD_RUNS] @ bound.astype(np.float32)
    return total / max(np.linalg.norm(total), 1e-9)


@dataclass
class LanguageModel:
    """Prototypes of languages, a row each, of length 1."""

    languages: list[str]
    prototypes: np.ndarray
    common: np.ndarray

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The most similar language, and (1 + cosine) / 2."""
        own = profile(text)
        if own is None or not self.languages:
            return UNDETERMINED, 0.0
        own = own - self.common * (own @ self.common)
        cosines = self.prototypes @ (own / max(np.linalg.norm(own), 1e-9))
        best = int(cosines.argmax())
        return self.languages[best], float(min(1.0, max(0.0, (1 + cosines[best]) / 2)))

    def predict(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add lang_pred and score (0 to 1) to every row; columns of these names
        are replaced. A null text, and one without letters, is undetermined
        ('und', 0); so is every text if the model has learnt no language."""

        @F.arrow_udf("struct<lang_pred: string, score: double>")
        def nearest(texts: pa.Array) -> pa.Array:
            found = [self.nearest(t.as_py()) for t in texts]
            return pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"]
            )

        text_session(docs)
        own = [F.col(f"_row.{c}") for c in docs.columns if c not in ("lang_pred", "score")]
        found = docs.select(F.struct(*docs.columns).alias("_row"), nearest(F.col(text).cast("string")).alias("_found"))
        return found.select(*own, "_found.lang_pred", "_found.score")


def fit_languages(docs: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Learn the languages of docs, which has text and lang; rows with null in
    either are left out, and so are texts without letters.

    About per_language documents of each language are used, chosen by the hash
    of their text; all of them, if there are fewer. A prototype takes a few
    kilobytes of the driver's memory. What all languages have in common is taken off.
    """
    text_session(docs)
    labelled = docs.where("text is not null and lang is not null").select(F.col("lang").cast("string").alias("lang"), "text")
    sizes = [v for r in labelled.groupBy("lang").count().collect() for v in (F.lit(r["lang"]), F.lit(min(1.0, per_language / r["count"])))]
    share = F.create_map(*sizes)[F.col("lang")] if sizes else F.lit(0.0)
    chosen = stage(labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30)), "language-samples")

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = profile(text.as_py())
                if own is not None:
                    sums[lang] = sums.get(lang, 0) + own
        for lang, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * SIZE, pa.string()), pa.array(np.arange(SIZE, dtype=np.int32)), pa.array(total.astype(np.float64))],
                names=["lang", "place", "value"],
            )

    parts = chosen.mapInArrow(bundle, "lang string, place int, value double")
    table = parts.groupBy("lang", "place").agg(F.sum("value").alias("value")).orderBy("lang", "place").toArrow()
    sums = table["value"].to_numpy().reshape(-1, SIZE)
    languages = table["lang"].to_pylist()[::SIZE]
    prototypes = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    common = prototypes.sum(0) if len(languages) > 1 else np.zeros(SIZE)
    common = common / max(np.linalg.norm(common), 1e-9)
    prototypes = prototypes - np.outer(prototypes @ common, common)
    prototypes /= np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9)
    return LanguageModel(languages, prototypes.astype(np.float32), common.astype(np.float32))
