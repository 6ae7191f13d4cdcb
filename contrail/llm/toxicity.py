"""Toxicity by a chain of linear models, each reading the verdicts of those before it.

Categories of toxic text hang together, so they are predicted one after
another: every later model also gets the probabilities of the earlier ones.
What it learns from must look like what it will meet, so during training
those probabilities come from models that didn't see the text (out of fold).

Features are word stems: beginnings of words that are far more frequent in
toxic training texts, in whatever language, and whole words that start with
one, so that a harmless word can be told from a slur with the same beginning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.corpus import in_sample, refuse_empty, stored, table
from contrail.llm.quality import held_out

THRESHOLD = 0.5
SAMPLE = 8_000
STEM_LENGTHS = range(4, 9)
STEMS, WORDS = 150, 250
FOLDS = 4
# Severity grades of labelled toxic text, from rare to common, by its number of stems in all and per 100 words.
CATEGORIES = ("dense", "repeated", "toxic")
REPEATED, DENSE = 4, 1.0
BETWEEN_WORDS = regex.compile(r"[^\p{L}\p{M}\p{N}]+")


def _spaced(text: str) -> str:
    """The text's words in lower case with a space on either side, whatever stood between them; accents belong to their letter."""
    return " " + BETWEEN_WORDS.sub(" ", text.lower()) + " "


@lru_cache(maxsize=2)
def _automaton(terms: tuple[str, ...]):
    import ahocorasick

    found = ahocorasick.Automaton()
    for term in terms:
        found.add_word(" " + term, term)
    if terms:
        found.make_automaton()
    return found


@dataclass(frozen=True)
class Vocabulary:
    """Word beginnings, and whole words that start with one."""

    stems: tuple[str, ...]
    words: tuple[str, ...]

    def counts(self, text: str) -> np.ndarray:
        """How often each stem, then each word occurs (up to 4), then both totals' size and share of the text."""
        stem_at = {s: i for i, s in enumerate(self.stems)}
        word_at = {w: i for i, w in enumerate(self.words, len(self.stems))}
        found = np.zeros(len(self.stems) + len(self.words), np.float32)
        spaced = _spaced(text)
        if len(found):
            for end, term in _automaton(tuple({*self.stems, *self.words})).iter(spaced):
                if term in stem_at:
                    found[stem_at[term]] += 1
                if term in word_at and spaced[end + 1] == " ":
                    found[word_at[term]] += 1
        return np.minimum(found, 4)


def choose_vocabulary(texts: DataFrame) -> Vocabulary:
    """Stems most tied to toxic texts, and frequent words that start with them, from (text, toxic) rows."""
    @F.pandas_udf("array<string>")
    def terms(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [term for w in set(_spaced(t).split())
                                    for term in (w + "$", *(w[:n] for n in STEM_LENGTHS if n <= len(w)))])

    toxic = texts.agg(F.sum("toxic"), F.count("*")).first()
    ill, well = max(toxic[0] or 0, 1), max(toxic[1] - (toxic[0] or 0), 1)
    shares = (texts.select("toxic", F.explode(F.array_distinct(terms("text"))).alias("term"))
              .groupBy("term").agg(F.sum("toxic").alias("ill"), F.count("*").alias("all")).where("all >= 5"))
    tied = (F.col("ill") / ill - (F.col("all") - F.col("ill")) / well) / F.sqrt(F.col("all") / (ill + well))
    stems = [r.term for r in shares.where(~F.col("term").endswith("$")).orderBy(F.desc(tied), "term").limit(STEMS).collect()]
    starts = F.lit(False)
    for length in STEM_LENGTHS:
        starts |= F.substring("term", 1, length).isin([s for s in stems if len(s) == length] or [""])
    words = shares.where(F.col("term").endswith("$") & starts).orderBy(F.desc("all"), "term").limit(WORDS).collect()
    return Vocabulary(tuple(stems), tuple(r.term[:-1] for r in words))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _with_one(rows: np.ndarray) -> np.ndarray:
    return np.column_stack([rows, np.ones(len(rows))]).astype(np.float32)


def _linear(rows: np.ndarray, truth: np.ndarray, steps: int = 250, rate: float = 0.05) -> np.ndarray:
    """Weights (last: bias) of a logistic regression with a small penalty, by Adam."""
    rows = _with_one(rows)
    weights, speed, power = (np.zeros(rows.shape[1], np.float32) for _ in range(3))
    for step in range(1, steps + 1):
        slope = (_sigmoid(rows @ weights) - truth) @ rows / max(len(rows), 1) + 1e-4 * weights
        speed += 0.1 * (slope - speed)
        power += 0.001 * (slope * slope - power)
        weights -= rate * (speed / (1 - 0.9 ** step)) / (np.sqrt(power / (1 - 0.999 ** step)) + 1e-8)
    return weights


@dataclass(frozen=True)
class Chain:
    """Linear models in order; each reads the features and all earlier probabilities."""

    models: tuple[np.ndarray, ...]

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        """A column of probabilities per category."""
        first = rows.shape[1]
        for weights in self.models:
            rows = np.column_stack([rows, _sigmoid(_with_one(rows) @ weights)])
        return rows[:, first:]


def fit_chain(rows: np.ndarray, truth: np.ndarray, folds: int = FOLDS) -> Chain:
    """Train one model per column of ``truth``, passing on out-of-fold probabilities."""
    fold, models = np.arange(len(rows)) % folds, []
    for category in truth.T:
        unseen = np.zeros(len(rows))
        for k in range(folds):
            unseen[fold == k] = _sigmoid(_with_one(rows[fold == k]) @ _linear(rows[fold != k], category[fold != k]))
        models.append(_linear(rows, category))
        rows = np.column_stack([rows, unseen])
    return Chain(tuple(models))


def train(docs: DataFrame, labels: DataFrame) -> tuple[Vocabulary, Chain]:
    """Vocabulary and chain from about ``SAMPLE`` labelled documents outside the held-out fifth.

    Rows with a null doc_id, text or label teach nothing. Without any, every
    text scores one half.
    """
    usable = labels.select(F.col("doc_id").cast("long"), "toxic").where(
        F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
    count = usable.count()
    usable = usable.where(in_sample(F.xxhash64("doc_id"), SAMPLE, count)).distinct()
    # SAMPLE bounds this side, so it can go to every task. The texts found are written once, for the passes below.
    texts = stored(docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")
                   .join(F.broadcast(usable), "doc_id"), "toxicity-sample")
    vocabulary = choose_vocabulary(texts)

    @F.pandas_udf("array<float>")
    def counted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: np.r_[vocabulary.counts(t), np.float32(len(t.split()))])

    sample = texts.select("doc_id", "toxic", counted("text").alias("counts")).orderBy("doc_id", "toxic").collect()
    refuse_empty(sample, SAMPLE, count, "labels")
    width = len(vocabulary.stems) + len(vocabulary.words)
    rows = np.array([r["counts"] for r in sample], np.float32).reshape(len(sample), width + 1)
    toxic, stems = np.array([r["toxic"] for r in sample], float), rows[:, :len(vocabulary.stems)]
    hits = stems.max(axis=1, initial=0) + (stems > 0).sum(axis=1) / len(STEM_LENGTHS)
    grades = np.column_stack([toxic * (100 * hits / np.maximum(rows[:, -1], 1) >= DENSE), toxic * (hits >= REPEATED), toxic])
    return vocabulary, fit_chain(rows[:, :-1], grades)


def score(docs: DataFrame, vocabulary: Vocabulary, chain: Chain) -> DataFrame:
    """(doc_id, dense, repeated, toxic) per row of ``docs``: a probability for each category.

    Null texts count as empty; repeated rows stay repeated and a null doc_id
    stays null. Only doc_id and text are read.
    """
    width = len(vocabulary.stems) + len(vocabulary.words)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([vocabulary.counts(t.as_py()) for t in batch["text"]], np.float32).reshape(batch.num_rows, width)
            chances = chain(rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c.astype(float)) for c in chances.T)],
                                             ["doc_id", *CATEGORIES])

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(scored, "doc_id long, " + ", ".join(f"{c} double" for c in CATEGORIES)))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: held_out, score, predicted (1 from ``THRESHOLD`` up) and its severity grades."""
    docs = table(spark, tables_dir, "documents")
    scored = score(docs, *train(docs, table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxic").alias("score"),
                         (F.col("toxic") >= THRESHOLD).cast("int").alias("predicted"), "repeated", "dense")
