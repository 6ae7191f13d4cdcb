"""Text quality classifier trained from trusted good texts and unlabelled ones.

Bad text has endless forms, so nobody labels a fair sample of it. Positive-
unlabelled learning needs none: with ``prior`` the share of good text among
unlabelled text, the risk of a scorer is that on the positives, weighted by
the prior, plus that of calling unlabelled text bad, less what good text adds
to the latter. That difference can't truly be negative; where a fit drives it
below zero it is overfitting, and training steps back instead.

Features describe the shape of the whole text, in any language: which classes
of bytes follow each other, and how often words and lines repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.corpus import in_sample, refuse_empty, table

ACCEPT = 0.3
SAMPLE_POSITIVES, SAMPLE_UNLABELLED = 4_000, 12_000
ROWS_AT_ONCE = 500

# Byte classes: other, lower case, upper case, digit, space, line break, sentence marks, other marks, non-ASCII.
BYTE_CLASS = np.zeros(256, np.uint8)
for _kind, _members in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t", b"\n\r", b".,;:?'\"!-()",
                                  b"#$%&*+/<=>@[\\]^_`{|}~", range(128, 256)), 1):
    BYTE_CLASS[list(_members)] = _kind
CLASSES = 9
N_FEATURES = CLASSES * CLASSES + 5


def features(text: bytes) -> np.ndarray:
    """Shape of a text: square-rooted shares of byte-class pairs, then length and repetition. Zeros if empty."""
    found = np.zeros(N_FEATURES, np.float32)
    words = text.split()
    if not words:
        return found
    kinds = BYTE_CLASS[np.frombuffer(text, np.uint8)]
    pairs = np.bincount(kinds[:-1] * np.uint8(CLASSES) + kinds[1:], minlength=CLASSES * CLASSES)
    lines = text.splitlines()
    found[:-5] = np.sqrt(pairs / len(text))
    found[-5:] = (np.log1p(len(words)) / 10, len(text) / len(words) / 20, len(set(words)) / len(words),
                  sum(map(bytes.__eq__, words, words[1:])) / len(words), len(set(lines)) / len(lines))
    return found


@dataclass(frozen=True)
class Scorer:
    """A linear scorer over scaled features; scores are probabilities of good text."""

    weights: np.ndarray
    bias: float
    centre: np.ndarray
    scale: np.ndarray

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(((rows - self.centre) / self.scale) @ self.weights + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1200, rate: float = 0.02) -> Scorer:
    """Minimise the non-negative unbiased risk of the logistic loss with Adam.

    Without positives or unlabelled rows there is nothing to learn; every text
    then scores ``prior``.
    """
    width = N_FEATURES
    if not len(positive) or not len(unlabelled):
        odds = np.clip(prior, 1e-6, 1 - 1e-6)
        return Scorer(np.zeros(width), float(np.log(odds / (1 - odds))), np.zeros(width), np.ones(width))
    centre, scale = unlabelled.mean(0), unlabelled.std(0) + 0.02
    with_one = lambda rows: np.column_stack([(rows - centre) / scale, np.ones(len(rows))]).astype(np.float32)
    good, mixed = with_one(positive), with_one(unlabelled)
    weights, speed, power = (np.zeros(width + 1, np.float32) for _ in range(3))
    decay = np.r_[np.full(width, 1e-3), 0].astype(np.float32)
    for step in range(1, steps + 1):
        p_good, p_mixed = _sigmoid(good @ weights), _sigmoid(mixed @ weights)
        as_good = -((1 - p_good) @ good) / len(good) * prior
        as_bad = (p_mixed @ mixed) / len(mixed) - (p_good @ good) / len(good) * prior
        bad_risk = -np.log1p(-p_mixed + 1e-7).mean() + prior * np.log1p(-p_good + 1e-7).mean()
        slope = (as_good + as_bad if bad_risk >= 0 else -as_bad) + decay * weights
        speed += 0.1 * (slope - speed)
        power += 0.001 * (slope * slope - power)
        weights -= rate * (speed / (1 - 0.9 ** step)) / (np.sqrt(power / (1 - 0.999 ** step)) + 1e-8)
    return Scorer(weights[:-1].astype(float), float(weights[-1]), centre, scale)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a fifth of all, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _share(rows: DataFrame, wanted: int) -> DataFrame:
    """About ``wanted`` of the rows (all if there are fewer), chosen by a hash of doc_id without sorting."""
    return rows.where(in_sample(F.xxhash64("doc_id"), wanted, rows.count()))


def _with_features(docs: DataFrame) -> DataFrame:
    def shaped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array([features(t.as_py() or b"") for t in batch["text"]], pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["trusted"], rows], ["doc_id", "trusted", "shape"])

    return docs.mapInArrow(shaped, "doc_id long, trusted boolean, shape array<float>")


def train(docs: DataFrame, labels: DataFrame) -> Scorer:
    """Fit a scorer on documents outside the held-out fifth.

    ``labels`` (doc_id, quality) marks trusted positives with 1. The class
    prior is estimated as the share of 1 among the labels used. Training
    reads a sample of about ``SAMPLE_POSITIVES`` positives and
    ``SAMPLE_UNLABELLED`` other documents, whatever the size of the corpus.
    """
    usable = labels.select(F.col("doc_id").cast("long"), "quality").where(
        F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
    prior, positives = usable.agg(F.avg((F.col("quality") == 1).cast("int")), F.count_if(F.col("quality") == 1)).first()
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    trusted = _share(usable.where("quality = 1").select("doc_id").distinct(), SAMPLE_POSITIVES)
    others = _share(texts.select("doc_id").where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))),
                    SAMPLE_UNLABELLED)
    chosen = trusted.withColumn("trusted", F.lit(True)).union(others.distinct().withColumn("trusted", F.lit(False)))
    # The sample sizes above bound this side, so it can go to every task.
    sample = _with_features(texts.join(F.broadcast(chosen), "doc_id")).dropDuplicates(["doc_id", "trusted"]).collect()
    refuse_empty([r for r in sample if r["trusted"]], SAMPLE_POSITIVES, positives, "trusted labels")
    shapes = lambda kind: np.array([r["shape"] for r in sample if r["trusted"] is kind], float).reshape(-1, N_FEATURES)
    return fit(shapes(True), shapes(False), 0.5 if prior is None else prior)


def score(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """``docs`` with a column ``quality_score`` (0 to 1, higher is better), replacing one of that name.

    The score depends on the text alone; null counts as empty.
    """
    @F.pandas_udf("double")
    def scored(texts):
        return type(texts)(scorer(np.array([features(t) for t in texts]).reshape(-1, N_FEATURES)))

    return docs.withColumn("quality_score", scored(F.coalesce(F.col("text").cast("binary"), F.lit(b""))))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``ACCEPT``, with their columns as they were; null counts as empty."""
    scorer = train(docs, labels)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                shapes = np.array([features((t.as_py() or "").encode()) for t in part["text"]])
                yield part.filter(pa.array(scorer(shapes) >= ACCEPT))

    return docs.mapInArrow(good, docs.schema)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score and predicted (1 from ``ACCEPT`` up)."""
    docs = table(spark, tables_dir, "documents")
    scored = score(docs.select("doc_id", "text"), train(docs, table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= ACCEPT).cast("int").alias("predicted"))
