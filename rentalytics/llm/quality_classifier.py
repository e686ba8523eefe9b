"""A document quality classifier trained by co-training.

Two logistic classifiers see different views of a document: one the words of
its text, the other the page around it, that is its source, language, length
and mixture of characters.  In every round each view labels the unlabelled
documents it is confident about, and the other view learns from them.  In the
end the views' scores are calibrated and combined on labelled documents that
neither was trained on.

The classifiers are fitted on bounded samples; every document is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from rentalytics.llm.batches import unused_name
from rentalytics.llm.words import chunks, hash_words, mix, owners, text_bytes
from rentalytics.sources.tables import read_table

#: Labelled and unlabelled documents in the training samples, about.
LABELLED = 6_000
UNLABELLED = 2_000
#: Rounds of exchanged labels, and how sure a view must be to pass one on.
ROUNDS = 3
CONFIDENCE = 0.98

FEATURES = 2**20
#: Bytes of the beginnings of words that count besides whole words, so that
#: the forms of a word count together.
BEGINNINGS = (5, 6, 7)
#: A word or beginning that a text has so many times also counts as frequent.
OFTEN = 3
#: How unevenly the classes must share a feature for it to get a weight.
MIN_DEVIATION = 4.0
#: Documents whose probability of being good is lower are rejected.
MIN_PROBABILITY = 0.5


def text_view(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Features of the distinct words and beginnings of words of each text, of
    those it has often, and of how much it repeats, in steps: (row, feature)
    pairs by row."""
    words, offsets = hash_words(batch.column("text"), letters=True, beginnings=BEGINNINGS)
    ids = (words % np.uint64(FEATURES // 2)).astype(np.int64) * 2
    pairs, counts = np.unique(owners(offsets)[:, None] * FEATURES + ids, return_counts=True)
    often = pairs[counts >= OFTEN] ^ 1
    rows = np.arange(batch.num_rows)
    distinct = np.bincount(pairs // FEATURES, minlength=len(rows))
    repeats = (4 * np.log2(np.maximum(1, np.diff(offsets) * ids.shape[1])
                           / np.maximum(1, distinct))).astype(int)
    pairs = np.unique(np.concatenate([pairs, often, rows * FEATURES + np.clip(repeats, 0, 40)]))
    return pairs // FEATURES, pairs % FEATURES


def page_view(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Features of each page: source, language, the scale of its length and
    the shares of letters, capitals, digits, symbols, white space, lines and
    other characters, each in steps."""
    data, offsets = text_bytes(batch.column("text"))
    kinds = np.full(256, 3)
    kinds[97:123], kinds[65:91], kinds[48:58], kinds[128:] = 0, 1, 2, 4
    kinds[[9, 11, 12, 13, 32]], kinds[10], kinds[[33, 44, 46, 63]] = 5, 6, 7
    rows = np.arange(batch.num_rows)
    counts = np.bincount(owners(offsets) * 8 + kinds[data], minlength=8 * len(rows)).reshape(-1, 8)
    size = np.diff(offsets)
    steps = np.column_stack([np.log2(1 + 256 * counts / np.maximum(size, 1)[:, None]),
                             np.log2(1 + size)]).astype(np.uint64)
    names = [pa.array([f"{c}={v}" for v in batch.column(c).to_pylist()]) for c in ("source", "lang")]
    ids = np.column_stack([steps, *(hash_words(n)[0] for n in names)])
    ids = mix(ids + np.arange(ids.shape[1], dtype=np.uint64) * np.uint64(2**40)) % np.uint64(FEATURES)
    return np.repeat(rows, ids.shape[1]), ids.astype(np.int64).ravel()


VIEWS = (text_view, page_view)


def chance(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def telling(rows: np.ndarray, features: np.ndarray, labels: np.ndarray, size: int) -> np.ndarray:
    """Which features are found in one class so much more often than in the
    other that it is no chance: by MIN_DEVIATION standard deviations."""
    n, bad = (np.bincount(features, w, size) for w in (np.ones(len(rows)), 1.0 - labels[rows]))
    rate = 1 - labels.mean()
    return np.abs(bad - n * rate) > MIN_DEVIATION * np.sqrt(n * rate * (1 - rate)) + 1


def fit_logistic(rows: np.ndarray, features: np.ndarray, labels: np.ndarray, size: int,
                 steps: int = 300, rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights of ``size`` binary features and a bias (last), by Adam over the
    whole sample; features that tell nothing (``telling``) get none.
    ``labels`` is 0 or 1 by row."""
    kept = telling(rows, features, labels, size)[features]
    rows = np.concatenate([rows[kept], np.arange(len(labels))])
    features = np.concatenate([features[kept], np.full(len(labels), size)])
    used, features = np.unique(features, return_inverse=True)
    w, m, v = (np.zeros(len(used)) for _ in range(3))
    for t in range(1, steps + 1):
        p = chance(np.bincount(rows, w[features], len(labels)))
        g = np.bincount(features, (p - labels)[rows], len(used)) / len(labels) + decay * w
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    weights = np.zeros(size + 1)
    weights[used] = w
    return weights


def evidence(logits: list[np.ndarray]) -> np.ndarray:
    """What the combination weighs: both views' logits, the lower one, as a
    document is as bad as either view finds it, and a bias."""
    return np.column_stack([*logits, np.minimum(*logits), np.ones(len(logits[0]))])


@dataclass(frozen=True)
class Model:
    """Weights of both views, and of their ``evidence`` when combined."""

    views: tuple[np.ndarray, np.ndarray]
    combined: np.ndarray

    def probabilities(self, batch: pa.RecordBatch) -> np.ndarray:
        """Each row's probability of being a good document."""
        logits = [np.bincount(rows, w[ids], batch.num_rows) + w[-1]
                  for w, (rows, ids) in zip(self.views, (view(batch) for view in VIEWS))]
        return chance(evidence(logits) @ self.combined)


def training_sample(docs: DataFrame, labels: DataFrame, labelled: int, unlabelled: int) -> list:
    """Rows (good, text_view, page_view) of sampled documents: good is 1, 0 or
    None where unlabelled, the views are the features as bytes.  A document
    is good if its quality is 1 and it is not toxic."""
    verdict = (F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 0)
               .when(F.col("quality") == 1, 1))
    known = labels.select("doc_id", verdict.alias("good")).dropna().groupBy("doc_id").agg(
        F.min("good").alias("good"))
    known = known.sample(fraction=min(1.0, labelled / max(1, known.count())), seed=1)
    share = min(1.0, unlabelled / max(1, docs.count()))
    rows = (docs.select("doc_id", "text", "source", "lang")
            .join(F.broadcast(known), "doc_id", "left")
            .where(F.col("good").isNotNull() | (F.rand(seed=2) < share)))

    def features(batches):
        for batch in (part for b in batches for part in chunks(b)):
            columns = [batch.column("good")]
            for view in VIEWS:
                owner, ids = view(batch)
                cuts = np.searchsorted(owner, np.arange(1, batch.num_rows))
                columns.append(pa.array([x.astype(np.int32).tobytes() for x in np.split(ids, cuts)],
                                        pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, ["good", "text_view", "page_view"])

    return rows.mapInArrow(features, "good int, text_view binary, page_view binary").collect()


def co_train(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED,
             unlabelled: int = UNLABELLED, rounds: int = ROUNDS) -> Model:
    """Fit the classifier on documents (doc_id, text, source, lang) and labels
    (doc_id, quality, toxic).  Without labels of both classes, every document
    gets the more frequent one, good if there are none."""
    sample = training_sample(docs, labels, labelled, unlabelled)
    good = np.array([-1 if r.good is None else r.good for r in sample])
    if not (good == 0).any() or not (good == 1).any():
        none = np.zeros(FEATURES + 1)
        return Model((none, none), np.array([0.0, 0.0, 0.0, -5.0 if (good == 0).any() else 5.0]))
    views = []
    for name in ("text_view", "page_view"):
        ids = [np.frombuffer(r[name], np.int32) for r in sample]
        views.append((np.repeat(np.arange(len(ids)), [len(x) for x in ids]), np.concatenate(ids)))
    held = (good >= 0) & (np.arange(len(good)) % 5 == 0)
    known = [np.where(held, -1, good) for _ in views]
    for turn in range(rounds):
        weights, logits = [], []
        for (rows, ids), own in zip(views, known):
            used = own >= 0
            number = np.cumsum(used) - 1
            at = used[rows]
            weights.append(fit_logistic(number[rows[at]], ids[at], own[used], FEATURES))
            logits.append(np.bincount(rows, weights[-1][ids], len(good)) + weights[-1][-1])
        if turn < rounds - 1:
            for own, other in zip(known, reversed(logits)):
                p = chance(other)
                free = (good < 0) & (own < 0)
                own[free & (p > CONFIDENCE)] = 1
                own[free & (p < 1 - CONFIDENCE)] = 0
    # Calibrate: fit the logits' weights on the labelled documents held back.
    x, y = evidence(logits)[held], good[held]
    scale = np.maximum(1, np.abs(x).mean(axis=0))
    combined = np.array([0.5, 0.5, 1.0, 0.0])
    for _ in range(3000):
        combined -= 0.3 * ((x / scale).T @ (chance(x / scale @ combined) - y) / max(1, len(y))
                           + 1e-3 * combined)
    combined /= scale
    return Model(tuple(weights), combined)


def with_quality(docs: DataFrame, model: Model, column: str = "quality_probability") -> DataFrame:
    """All rows and columns, and the probability of being a good document in a
    new ``column``.  A missing text is judged as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast((model.views, model.combined))

    def score(batches):
        fitted = Model(*shared.value)
        for batch in (part for b in batches for part in chunks(b)):
            yield batch.append_column(column, pa.array(fitted.probabilities(batch), pa.float64()))

    schema = StructType([*docs.schema, StructField(column, DoubleType())])
    return docs.mapInArrow(score, schema)


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's probability of being good, and whether it is kept:
    doc_id, quality_probability, kept."""
    scored = with_quality(docs.select("doc_id", "text", "source", "lang"), co_train(docs, labels))
    return scored.select("doc_id", "quality_probability",
                         (F.col("quality_probability") >= MIN_PROBABILITY).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier keeps, with all their columns."""
    probability = unused_name(docs, "quality_probability")
    return (with_quality(docs, co_train(docs, labels), probability)
            .where(F.col(probability) >= MIN_PROBABILITY).drop(probability))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """``classify_quality`` over the ``documents`` and ``labels`` tables."""
    return classify_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
