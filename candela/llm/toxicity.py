"""Toxicity scores: gradient-boosted trees over a few dense features of a
text, calibrated by isotonic regression."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.staging import stage, text_session

#: Common English insults, known before any label is seen.
INSULTS = (
    "idiot moron stupid scum trash worthless pathetic loser clown disgusting "
    "dumb fool imbecile jerk creep coward filth vermin garbage freak"
).split()

#: Words for the person addressed, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted ustedes".split()
)

#: Characters that stand in for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")

#: Letters with digits or symbols between them.
_DISGUISED = re.compile(r"[a-z]+(?:[0-9@$!*._-]+[a-z]+)+")
_EDGES = ".,;:!?\"'()[]{}*#$%&|-_<>"

FEATURES = (
    "learned_density", "learned_hits", "heaviest_hit", "insult_density", "near_second_person",
    "second_person_density", "capitals", "exclamation", "punctuation", "disguised_density", "disguised_hits",
)
NEARBY_WORDS = 5

#: Labelled documents that a model is fitted on at most, and lexicon entries.
MOST_TRAINING_DOCUMENTS = 20_000
MOST_TERMS = 5_000


def word_terms(word: str) -> tuple[str, ...]:
    """The forms under which the lexicon knows a word: itself and its
    beginnings, since endings vary with grammar."""
    return (word, word[:4] + "~", word[:5] + "~", word[:6] + "~") if len(word) > 4 else (word,)


def text_features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """Values of FEATURES for a whole text; all 0 for a null or empty one."""
    if not text:
        return [0.0] * len(FEATURES)
    lower = text.lower()
    words = [w.strip(_EDGES) for w in lower.split()]
    n = max(1, len(words))
    weights = {}
    for w in set(words):
        found = [lexicon[t] for t in word_terms(w) if t in lexicon]
        if found:
            weights[w] = max(found)
    hits = [i for i, w in enumerate(words) if w in weights] if weights else []
    persons = [i for i, w in enumerate(words) if w in SECOND_PERSON]
    near = {i for i in persons for i in range(i - NEARBY_WORDS, i + NEARBY_WORDS + 1)} if hits else ()
    disguised = _DISGUISED.findall(lower)
    plain = [re.sub(r"[^a-z]", "", w.translate(DISGUISES)) for w in disguised]
    letters = sum(map(str.isalpha, text)) or 1
    return [
        len(hits) / n,
        float(len(hits)),
        max(weights.values(), default=0.0),
        sum(map(words.count, INSULTS)) / n if not weights else sum(words[i] in INSULTS for i in hits) / n,
        sum(i in near for i in hits) / n,
        len(persons) / n,
        sum(map(str.isupper, text)) / letters,
        text.count("!") / n,
        sum(map(text.count, ".,;:?")) / n,
        len(disguised) / n,
        float(sum(any(t in lexicon for t in word_terms(w)) for w in plain)),
    ]


def _features(text: Column, lexicon: dict[str, float]) -> Column:
    @F.arrow_udf("array<double>")
    def batch(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t.as_py(), lexicon) for t in texts], pa.list_(pa.float64()))

    return array_to_vector(batch(text))


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Terms that toxic documents hold at least ten times as often as others,
    with the logarithm of that ratio; the known insults weigh 1 at least."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = {w.strip(_EDGES) for w in (text or "").lower().split()}
                counts[toxic].update({t for w in words for t in word_terms(w) if t})
        terms = [t for t in counts[1]]
        yield pa.RecordBatch.from_pydict({"term": pa.array(terms, pa.string()), "toxic": pa.array([counts[1][t] for t in terms], pa.int64()), "clean": pa.array([0] * len(terms), pa.int64())})
        clean = [t for t in counts[0]]
        yield pa.RecordBatch.from_pydict({"term": pa.array(clean, pa.string()), "toxic": pa.array([0] * len(clean), pa.int64()), "clean": pa.array([counts[0][t] for t in clean], pa.int64())})

    totals = labelled.groupBy("toxic").count().collect()
    n = {row["toxic"]: row["count"] for row in totals}
    terms = (
        labelled.select("text", "toxic").mapInArrow(count, "term string, toxic bigint, clean bigint")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumn("ratio", (F.col("toxic") / max(1, n.get(1, 0))) / ((F.col("clean") + 1) / max(1, n.get(0, 0))))
        .where("toxic >= 4 and ratio >= 10")
        .orderBy(F.desc("toxic"), "term")
        .limit(MOST_TERMS)
    )
    return dict.fromkeys(INSULTS, 1.0) | {r.term: r.w for r in terms.select("term", F.log("ratio").alias("w")).collect()}


@dataclass
class ToxicityModel:
    """A fitted lexicon, its trees and their calibration."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add score (0 to 1, higher: likelier toxic) and predicted (1 from
        0.5 on) to every row; columns of these names are replaced. Only the
        text counts. A model without trees finds nothing toxic (score 0)."""
        if self.trees is None:
            kept = docs.select(*[c for c in docs.columns if c not in ("score", "predicted")])
            return kept.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})
        own = [F.col(f"_row.{c}") for c in docs.columns if c not in ("score", "predicted")]
        rows = docs.select(F.struct(*docs.columns).alias("_row"), _features(F.col(text), self.lexicon).alias("features"))
        raw = self.trees.transform(rows).select("_row", vector_to_array("probability")[1].alias("margin"))
        scored = self.calibration.transform(raw)
        score = F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0))
        return scored.select(*own, score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_documents: int = MOST_TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit on labelled documents: docs has doc_id and text, labels doc_id and
    toxic (0 or 1; rows with null are left out).

    At most most_documents labels are used, those with the smallest hashes of
    their doc_id. Half of them give the lexicon, three eighths the trees and
    the rest the calibration, so each part sees how the one before it does on
    texts that are new to it. If a part has one class only, there is nothing to
    learn from, and the model is without trees.
    """
    text_session(docs)
    chosen = (
        labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents)
    )
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(8))
    rows = stage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("part", part), "labelled")
    lexicon = learn_lexicon(rows.where("part < 4"))
    features = rows.where("part >= 4").select("part", F.col("toxic").cast("double").alias("label"), _features(F.col("text"), lexicon).alias("features"))
    features = stage(features.coalesce(4), "toxicity-features")
    training, calibration = features.where("part < 7"), features.where("part = 7")
    if any(part.select("label").distinct().count() < 2 for part in (training, calibration)):
        return ToxicityModel(lexicon, None, None)
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=1).fit(training)
    margins = trees.transform(calibration).select("label", vector_to_array("probability")[1].alias("margin"))
    return ToxicityModel(lexicon, trees, IsotonicRegression(featuresCol="margin", labelCol="label").fit(margins))
