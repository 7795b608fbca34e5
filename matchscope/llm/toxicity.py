"""Toxicity scores from boosted trees over dense text features, calibrated by isotonic regression."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchscope.llm.batches import add_columns, chunks
from matchscope.session import materialize

FOLDS = 5
LEAST_DOCUMENTS = 5
LEAST_Z = 5.0
NEAR_WORDS = 5
KNOWN_WORDS = 500_000

# Common insults, as a start where labels are few.
INSULTS = frozenset(
    "idiot idiots moron morons stupid dumb loser losers scum trash garbage worthless pathetic disgusting clown fool fools "
    "imbecile jerk creep pig filth filthy vermin retard bastard bitch asshole shit fuck fucking crap hate kill ugly "
    "idiota estúpido imbécil basura asco dummkopf blöd arschloch scheiße abschaum idiote stupide connard merde ordure".split()
)
SECOND_PERSON = frozenset("you your yours yourself ur u du dich dir dein deine ihr euch tu te tú ti vos usted vous toi ton ta tes votre".split())

FEATURES = (
    "learned_density", "learned_words", "learned_highest", "insult_density", "insult_near_you", "you_density",
    "capital_rate", "shout_rate", "punctuation_rate", "obfuscation_rate", "stretch_rate", "log_words",
)

_WORD = re.compile(r"[^\W\d_]+")
_OBFUSCATED = re.compile(r"[0-9@$*!#](?<=[^\W\d_].)(?=[^\W\d_])")
_STRETCHED = re.compile(r"([^\W\d_])\1\1")
_CAPITALS = re.compile(r"[^\W\d_a-zß-öø-ÿ]")
_PUNCTUATION = re.compile(r"[^\w\s]")


def stems(word: str) -> list[str]:
    """A word itself, marked by its end, and its beginnings of four to seven letters."""
    return [word + "$", *(word[:n] for n in range(4, min(len(word), 7) + 1))]


def fold() -> Column:
    """Which of ``FOLDS`` parts a document belongs to by its id's checksum: 0 is held out, 1-2 teach words, 3 trees, 4 calibration."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(FOLDS))


def learn_lexicon(labelled: DataFrame, size: int) -> dict[str, float]:
    """Stems that toxic texts use more often than others, with the logarithm of how much more often.

    Counts documents over all rows of ``labelled`` (``text``, ``toxic``); at
    most ``size`` stems, the most significant, come to the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                counts: tuple[Counter, Counter] = (Counter(), Counter())
                for text, toxic in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    words = set(_WORD.findall((text or "").lower()))
                    counts[toxic].update({s for w in words for s in stems(w)})
                    counts[toxic][""] += 1  # the number of documents
                for toxic in (0, 1):
                    found = counts[toxic]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found, pa.string()), pa.array(found.values(), pa.int64()), pa.array([toxic] * len(found), pa.int32())],
                        names=["stem", "n", "toxic"],
                    )

    counted = labelled.select("text", "toxic").mapInArrow(run, "stem string, n bigint, toxic int")
    by_stem = counted.groupBy("stem").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good"),
    )
    by_stem = materialize(by_stem.where((F.col("bad") >= LEAST_DOCUMENTS) | (F.col("stem") == "")), "stems")
    total = by_stem.where("stem = ''").first()
    if not total or not total["bad"] or not total["good"]:
        return {}
    bad, good = total["bad"], total["good"]
    rate_bad, rate_good = (F.col("bad") + 0.5) / (bad + 1), (F.col("good") + 0.5) / (good + 1)
    pooled = (F.col("bad") + F.col("good") + 1) / (bad + good + 2)
    z = (rate_bad - rate_good) / F.sqrt(pooled * (1 - pooled) * (1 / bad + 1 / good))
    scored = by_stem.where("stem != ''").select("stem", z.alias("z"), F.log(rate_bad / rate_good).alias("weight"))
    best = scored.where((F.col("z") >= LEAST_Z) & (F.col("weight") >= 1)).orderBy(F.desc("z"), "stem").limit(size)
    return {row["stem"]: row["weight"] for row in best.collect()}


class WordTraits(dict):
    """Numbers words as they are met and keeps in ``rows`` what each adds to a text's features."""

    def __init__(self, lexicon: dict[str, float]) -> None:
        super().__init__()
        self.lexicon = lexicon
        self.rows = np.zeros((1024, 7))

    def __missing__(self, word: str) -> int:
        number, low = len(self), word.lower()
        if number == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[number] = (
            max((self.lexicon.get(s, 0.0) for s in stems(low)), default=0.0),
            low in INSULTS,
            low in SECOND_PERSON,
            len(word),
            len(_CAPITALS.findall(word)),
            len(word) > 1 and word.isupper(),
            len(_STRETCHED.findall(word)),
        )
        self[word] = number
        return number


def text_features(text: str | None, traits: WordTraits) -> list[float]:
    """The values of ``FEATURES`` for a text."""
    text = text or ""
    words = _WORD.findall(text)
    numbers = np.fromiter(map(traits.__getitem__, words), np.int64, len(words))
    rows = traits.rows[numbers]
    weights, insult, second = rows[:, 0], rows[:, 1], rows[:, 2]
    _, insults, yous, letters, capitals, shouts, stretched = rows.sum(axis=0).tolist()
    count, letters = max(len(words), 1), max(letters, 1)
    learned, you, bad = np.flatnonzero(weights), np.flatnonzero(second), np.flatnonzero((weights != 0) | (insult != 0))
    near = 0
    if len(you) and len(bad):
        at = np.searchsorted(you, bad)
        gap = np.minimum(np.abs(you[np.minimum(at, len(you) - 1)] - bad), np.abs(you[np.maximum(at - 1, 0)] - bad))
        near = int((gap <= NEAR_WORDS).sum())
    return [
        float(weights.sum()) / count,
        math.log1p(len({words[i].lower() for i in learned})),
        float(weights.max(initial=0.0)),
        insults / count,
        near / count,
        yous / count,
        capitals / letters,
        shouts / count,
        len(_PUNCTUATION.findall(text)) / max(len(text), 1),
        len(_OBFUSCATED.findall(text)) / count,
        stretched / count,
        math.log1p(len(words)),
    ]


def add_features(df: DataFrame, lexicon: dict[str, float], keep: list[str] | None = None) -> DataFrame:
    """Add ``features``, the values of ``FEATURES`` for each whole text (null: empty)."""

    traits = WordTraits(lexicon)  # each task fills its own copy

    def compute(texts: pa.Array) -> list[pa.Array]:
        if len(traits) > KNOWN_WORDS:
            traits.clear()
        return [pa.array([text_features(t.as_py(), traits) for t in texts], pa.list_(pa.float64()))]

    return add_columns(df, "text", "features array<double>", compute, keep)


def fit(
    documents: DataFrame, labels: DataFrame, labelled: int = 100_000, lexicon_size: int = 5000
) -> tuple[dict[str, float], GBTClassificationModel, IsotonicRegressionModel] | float:
    """Learn words, trees and calibration from separate folds of the labelled documents.

    At most ``labelled`` of them are learned from, drawn by a hash of their ids,
    so the ids fit in every task and no text is shuffled to meet its label.
    The lexicon holds at most ``lexicon_size`` stems.  Several labels of a
    document count as toxic if one does; null labels are ignored.  If the folds of trees and calibration lack toxic or clean
    documents there is nothing to fit, and the share of toxic ones is returned.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max((F.col("toxic") > 0).cast("int")).alias("toxic"))
    known = materialize(known.where(fold() != 0).orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled), "toxicity-labels")
    texts = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    lexicon = learn_lexicon(texts.where(fold().isin(1, 2)), lexicon_size)
    examples = add_features(texts.where(fold().isin(3, 4)), lexicon, keep=["doc_id", "toxic"])
    examples = materialize(examples.select(fold().alias("fold"), array_to_vector("features").alias("features"), "toxic"), "toxicity-features")
    seen = {(r["fold"], r["toxic"]): r["count"] for r in examples.groupBy("fold", "toxic").count().collect()}
    if len(seen) < 4:
        return sum(n for (_, toxic), n in seen.items() if toxic) / max(sum(seen.values()), 1)
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=7).fit(examples.where("fold = 3"))
    rated = trees.transform(examples.where("fold = 4")).select(vector_to_array("probability")[1].alias("rated"), F.col("toxic").cast("double").alias("toxic"))
    # Equal ratings would all reach one task; their weighted mean gives the same fit.
    rated = rated.groupBy("rated").agg(F.avg("toxic").alias("toxic"), F.count(F.lit(1)).cast("double").alias("copies"))
    return lexicon, trees, IsotonicRegression(featuresCol="rated", labelCol="toxic", weightCol="copies").fit(rated)


def score_toxicity(documents: DataFrame, labels: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to all documents after learning from the labelled ones.

    Only whole texts enter a score; null and empty texts get one too.
    """
    model = fit(documents, labels)
    if isinstance(model, float):
        kept = [c for c in (documents.columns if keep is None else keep) if c.lower() not in ("score", "predicted")]
        return documents.select(*kept, F.lit(model).alias("score"), F.lit(int(model >= 0.5)).alias("predicted"))
    lexicon, trees, calibration = model
    names = [c for c in (documents.columns if keep is None else keep) if c.lower() not in ("score", "predicted")]
    # The models add columns of their own, which must not meet the input's.
    row = F.struct(*names).alias("row") if names else F.lit(None).alias("row")
    featured = add_features(documents.select(row, "text"), lexicon, ["row"])
    rated = trees.transform(featured.select("row", array_to_vector("features").alias("features")))
    scored = calibration.transform(rated.select("row", vector_to_array("probability")[1].alias("rated")))
    score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("prediction")))
    return scored.select(*(F.col("row")[c].alias(c) for c in names), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def document_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document whether it was held out from all learning, its score and the prediction."""
    scored = score_toxicity(documents, labels, keep=["doc_id"])
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score", "predicted")
