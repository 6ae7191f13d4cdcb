"""Document fingerprints that add up: a homomorphic hash of the multiset of paragraphs.

Each paragraph hashes to a wide vector, and a document's fingerprint is the
sum of its paragraphs' vectors, every lane modulo a power of two. The order of
paragraphs doesn't matter, and inserting or deleting one is an addition or a
subtraction, without the rest of the text.

A vector has two parts. Sixteen 64-bit lanes from a cryptographic hash decide
equality. Lanes of 16 bits count the paragraph's word triples, each with a
random lane and sign, so that texts sharing many of them have similar sums.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.corpus import table

LANES, COUNT_LANES = 16, 128
RANGE_DOCS = 2_000
BROADCAST_RANGES = 1_000_000
Fingerprint = tuple[np.ndarray, np.ndarray]


def fingerprint(text: str) -> Fingerprint:
    """Sum of the vectors of a text's lines; an empty text is one empty line."""
    import xxhash

    paragraphs = text.encode().split(b"\n")
    wide = b"".join([hashlib.shake_128(p).digest(8 * LANES) for p in paragraphs])
    triples = [t for p in paragraphs if (words := p.split())
               for t in (map(b" ".join, zip(words, words[1:], words[2:])) if len(words) > 3 else (b" ".join(words),))]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, triples, repeat(7)), np.uint64, len(triples))
    counts = np.bincount((hashes % np.uint64(2 * COUNT_LANES)).astype(np.int64), minlength=2 * COUNT_LANES)
    return (np.frombuffer(wide, np.uint64).reshape(-1, LANES).sum(axis=0, dtype=np.uint64),
            (counts[:COUNT_LANES] - counts[COUNT_LANES:]).astype(np.uint16))


def inserted(document: Fingerprint, paragraphs: Fingerprint) -> Fingerprint:
    """Fingerprint of a document after more paragraphs, given theirs."""
    return document[0] + paragraphs[0], document[1] + paragraphs[1]


def deleted(document: Fingerprint, paragraphs: Fingerprint) -> Fingerprint:
    """Fingerprint of a document without some of its paragraphs, given theirs."""
    return document[0] - paragraphs[0], document[1] - paragraphs[1]


def spelled(document: Fingerprint) -> str:
    """A fingerprint as base64 text."""
    return base64.b64encode(document[0].tobytes() + document[1].tobytes()).decode()


def likeness(a: Fingerprint, b: Fingerprint) -> float:
    """1 for equal multisets, else the cosine of the triple counts, near the share of triples in common; never under 0."""
    if np.array_equal(a[0], b[0]):
        return 1.0
    x, y = a[1].view(np.int16).astype(float), b[1].view(np.int16).astype(float)
    length = np.sqrt((x @ x) * (y @ y))
    return float(min(max(x @ y / length, 0.0), 1.0)) if length else 0.0


def edited(text: str, other: str) -> str:
    """``text`` with its last half, rounded down, replaced by as much of the start of ``other``."""
    half = len(text) // 2
    return text[:len(text) - half] + other[:half]


def with_next(docs: DataFrame) -> DataFrame:
    """Rows (range, is_next, doc_id, text) in which every document is followed by the next one by descending doc_id.

    Ids are cut into ranges of about ``RANGE_DOCS`` documents. In a range, sorted
    rows follow each other; the highest document of the next lower range is
    added at its end, marked ``is_next`` (after the lowest range: of the
    highest). So no task needs more than its own ranges, and text moves once.
    A missing doc_id counts as just below the lowest.
    """
    low, high, count = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    low = (low or 0) - 1
    width = max(1, ((high or 0) - low + 1) * RANGE_DOCS // max(count, 1))
    place = F.coalesce("doc_id", F.lit(low))
    ranged = docs.select("doc_id", "text", place.alias("place"), F.floor((place - low) / width).cast("long").alias("range"))
    tops = ranged.groupBy("range").agg(F.max("place").alias("place"))
    follows = tops.selectExpr("place", "coalesce(lead(range) OVER (ORDER BY range), min(range) OVER ()) AS follows")
    if count // RANGE_DOCS <= BROADCAST_RANGES:
        follows = F.broadcast(follows)
    here, there = (F.struct(F.col(c).alias("range"), F.lit(mark).alias("is_next")) for c, mark in (("range", False), ("follows", True)))
    both = F.when(F.col("follows").isNull(), F.array(here)).otherwise(F.array(here, there))
    return (ranged.join(follows, "place", "left").select("doc_id", "text", "place", F.inline(both))
            .repartition("range").sortWithinPartitions("range", "is_next", F.desc("place"))
            .select("range", "is_next", "doc_id", "text"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy that ends like the next document.

    ``near_edited`` and ``near_next`` say how like the document's fingerprint
    is to the edited copy's and to the next document's.
    """
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        before = None
        for batch in batches:
            rows = []
            for at, is_next, doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                now = at, is_next, doc_id, text, fingerprint(text)
                if before and before[0] == at and not before[1]:
                    _, _, own_id, own, own_print = before
                    copy = edited(own, text)
                    copy_print = own_print if copy == own else fingerprint(copy)
                    rows.append((own_id, len(own), hashlib.sha256(copy.encode()).hexdigest(), spelled(own_print),
                                 spelled(copy_print), likeness(own_print, copy_print), likeness(own_print, now[4])))
                before = now
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    docs = table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return with_next(docs).mapInArrow(compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                                "edited_fingerprint string, near_edited double, near_next double")
