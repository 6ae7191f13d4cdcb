"""Phrases whose words stand together far more often than by chance.

Counting phrases of every length would send each word around many times.
Instead, every word sends one edge of a de Bruijn graph: the longest phrase
that starts there, up to five words or the end of its piece of text. Equal
edges are added up. A shorter phrase is a node that edges start with, so it
occurs as often as the flow through it: the edges that run on past it and those
that end there with their piece.

Most edges of real text are unique and lead nowhere. Where two neighbouring
words are seldom together, no frequent phrase spans them, and an edge may end
between them as at the end of a piece. Which pairs are frequent is counted
first, by a hash, and kept in a bit table of fixed size; a pair let through by
mistake costs a longer edge, never a wrong count.

Where all occurrences of a phrase run on into one longer phrase, the path
between the two has no branches, and the longer phrase stands for both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.corpus import stored, table

LONGEST = 5
LEAST = 100
BEST = 2000
TEXT_AT_ONCE = 2 << 20  # bytes of text that a task cuts into words at a time
PAIR_BITS, TABLE_BITS = 40, 26  # of a pair's hash, and of the part of it that the table of frequent pairs is read by

# ASCII letters in lower case; sentence marks and line ends as a line break, tabs as a space.
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")


def cut_words(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """All words of the texts in order, as numbers into the array of distinct words; -1 where a piece ends."""
    marked = b"\n".join([*texts, b""]).translate(FOLDED).replace(b"\n", b" \n ")
    words = pc.split_pattern(pa.array([marked], pa.large_binary()), b" ").flatten().dictionary_encode()
    ids, distinct = words.indices.to_numpy().astype(np.int64), words.dictionary
    kind = np.zeros(len(distinct), np.int8)
    for word, value in ((b"", 1), (b"\n", 2)):
        if (at := pc.index(distinct, pa.scalar(word, pa.large_binary())).as_py()) >= 0:
            kind[at] = value
    found = kind[ids]
    return np.where(found == 2, -1, ids)[found != 1], distinct


def pair_hashes(ids: np.ndarray, distinct: pa.Array, lang: str) -> np.ndarray:
    """``PAIR_BITS`` bits for each word and the next, whatever stands there; the last has no next."""
    seed = xxhash.xxh64_intdigest(lang) >> 32
    hashes = np.array([xxhash.xxh64_intdigest(word, seed) for word in distinct.to_pylist()], np.uint64)
    mixed = hashes[ids[:-1]] * np.uint64(0x9E3779B97F4A7C15) ^ hashes[ids[1:]]
    return (mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - PAIR_BITS)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, pa.Array]]:
    """Words of each language's texts, at most about ``TEXT_AT_ONCE`` bytes together."""
    for batch in batches:
        langs = batch["lang"].to_pylist()
        waiting: dict[str, list[bytes]] = {}
        size = dict.fromkeys(langs, 0)
        for lang, text in zip(langs, batch["text"]):
            waiting.setdefault(lang, []).append(text.as_py())
            size[lang] += len(waiting[lang][-1])
            if size[lang] > TEXT_AT_ONCE:
                yield lang, *cut_words(waiting.pop(lang))
                size[lang] = 0
        for lang, texts in waiting.items():
            yield lang, *cut_words(texts)


def frequent_pairs(texts: DataFrame, least: int = LEAST) -> np.ndarray:
    """Bit table of the word pairs that occur at least ``least`` times, of ``2 ** TABLE_BITS`` bits at any corpus size."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, ids, distinct in _pieces(batches):
            inside = (ids[:-1] >= 0) & (ids[1:] >= 0)
            pairs, counts = np.unique(pair_hashes(ids, distinct, lang)[inside], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(counts)], ["pair", "n"])

    frequent = texts.mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bit = F.col("pair").bitwiseAND((1 << TABLE_BITS) - 1)
    words = (frequent.groupBy(F.shiftright(bit, 6).alias("at"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(pair & 63 AS int))")).alias("bits")).toArrow())
    bits = np.zeros(1 << TABLE_BITS - 6, np.int64)
    bits[words["at"].to_numpy()] = words["bits"].to_numpy()
    return bits


def edge_lengths(ids: np.ndarray, together: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Words of the edge that starts at each word, where ``together`` says whether it may run on to the next; 0 at piece ends."""
    runs_on = np.append(together & (ids[:-1] >= 0) & (ids[1:] >= 0), np.zeros(longest, bool))
    length, still = (ids >= 0).astype(np.int64), np.ones(len(ids), bool)
    for step in range(longest - 1):
        still &= runs_on[step:step + len(ids)]
        length += still
    return length


def edges(texts: DataFrame, least: int = LEAST) -> DataFrame:
    """(lang, phrase, n): how often each longest phrase starts, over all words of ``texts`` (lang, text as binary)."""
    table_of_pairs = texts.sparkSession.sparkContext.broadcast(frequent_pairs(texts, least))

    def started(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = table_of_pairs.value
        for lang, ids, distinct in _pieces(batches):
            at = pair_hashes(ids, distinct, lang).astype(np.int64) & (1 << TABLE_BITS) - 1
            length = edge_lengths(ids, (bits[at >> 6] >> (at & 63) & 1).astype(bool))
            alone = np.bincount(ids[length == 1], minlength=len(distinct))
            yield _batch(lang, distinct.filter(pa.array(alone > 0)), alone[alone > 0])
            starts = np.flatnonzero(length > 1)
            padded = np.append(ids, np.full(LONGEST, -1))
            columns = {k: np.where(length[starts] > k, padded[starts + k], -1) for k in range(LONGEST)}
            same = pd.DataFrame(columns).groupby(list(columns), sort=False).size()
            words = [distinct.take(pa.array(same.index.get_level_values(k).to_numpy(), mask=same.index.get_level_values(k).to_numpy() < 0))
                     for k in columns]
            yield _batch(lang, pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary()), null_handling="skip"), same.to_numpy())

    found = texts.mapInArrow(started, "lang string, phrase string, n long")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _batch(lang: str, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(phrases), pa.string()), phrases.cast(pa.binary()).cast(pa.string()),
                                       pa.array(counts, pa.int64())], ["lang", "phrase", "n"])


def _part(first: str, words: str) -> str:
    return f"array_join(slice(words, {first}, {words}), ' ')"


def phrase_counts(started: DataFrame, least: int = LEAST) -> DataFrame:
    """(lang, phrase, words, n) for every phrase that occurs at least ``least`` times, from the edges that start with it."""
    nodes = (started.select("lang", "n", F.split("phrase", " ").alias("words"))
             .selectExpr("lang", "n", "words", "explode(sequence(1, size(words))) AS length")
             .selectExpr("lang", f"{_part('1', 'length')} AS phrase", "n"))
    return (nodes.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
            .select("lang", "phrase", F.split("phrase", " ").alias("words"), "n"))


def without_unary_paths(counts: DataFrame) -> DataFrame:
    """Phrases of two words or more, but for those that always run on into a longer one on either side."""
    longer = counts.where("size(words) > 2")
    inner = [longer.selectExpr("lang", f"{_part(first, 'size(words) - 1')} AS phrase", "0L AS n", "n AS within") for first in ("1", "2")]
    return (counts.where("size(words) > 1").selectExpr("lang", "phrase", "n", "0L AS within").union(inner[0]).union(inner[1])
            .groupBy("lang", "phrase").agg(F.max("n").alias("n"), F.max("within").alias("within")).where("within < n")
            .select("lang", "phrase", F.split("phrase", " ").alias("words"), "n"))


def score_phrases(phrases: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, n, score): how many thousandths of the chance expectation, at the weakest cut.

    A phrase cut in two parts that occur l and r times among n words is
    expected l * r / n times. Products are decimals of 38 digits, exact for
    any corpus under 10 ** 17 words.
    """
    cuts = phrases.selectExpr("lang", "phrase", "n AS a", "words", "explode(sequence(1, size(words) - 1)) AS cut").selectExpr(
        "lang", "phrase", "a", "cut", f"{_part('1', 'cut')} AS left", f"{_part('cut + 1', 'size(words) - cut')} AS right")
    of = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    scored = (cuts.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"]).join(totals, "lang")
              .withColumn("score", F.expr("(1000 * CAST(a AS DECIMAL(18))) * CAST(n AS DECIMAL(18)) DIV (CAST(l AS DECIMAL(18)) * CAST(r AS DECIMAL(18)))")))
    return scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest")).select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")


def collocations(docs: DataFrame, least: int = LEAST, best: int = BEST) -> DataFrame:
    """The ``best`` highest-scoring phrases of each language, with rank.

    Reads lang (null: und) and text (null: empty) of ``docs``; repeated rows
    count each time. Words are what spaces and tabs leave between them; phrases
    never cross sentence marks or line ends.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    started = stored(edges(texts, least), "phrase-edges")
    totals = started.groupBy("lang").agg(F.sum("n").alias("n"))
    counts = stored(phrase_counts(started, least), "phrase-counts")
    scored = score_phrases(without_unary_paths(counts), counts, totals)
    ranked = scored.selectExpr("lang", "CAST(row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS long) AS rank",
                               "phrase", "a", "l", "r", "n", "score")
    return ranked.where(F.col("rank") <= best)


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of two to five words in each language of the documents."""
    return collocations(table(spark, tables_dir, "documents"))
