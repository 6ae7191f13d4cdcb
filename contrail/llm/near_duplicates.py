"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A document's fingerprint takes each bit by majority over the hashes of its
word shingles. Documents whose fingerprints differ in few bits are linked;
links are followed to whole groups. Steps:

1. fingerprint every text in Arrow batches; exact copies collapse to one row
   per distinct fingerprint before anything is compared;
2. cut the 64 bits into ``radius + 3`` blocks: two fingerprints within the
   radius agree on at least three whole blocks, so each fingerprint goes once
   to every choice of three blocks and meets there all it can link to;
3. inside such a bucket, order fingerprints by Gray rank, so neighbours share
   long bit patterns, factor the patterns shared by runs of neighbours into
   upper nodes and search top down: differences add up on the way, and a node
   over the radius drops its whole run;
4. emit only enough links to keep each bucket's groups connected (never all
   pairs) and join the groups of all buckets into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.components import components
from contrail.llm.corpus import stored, table

FAN_OUT = 8
QUERIES_AT_ONCE = 2048
BUCKET_ROWS_AT_ONCE = 200_000


def simhash(text: bytes, shingle_words: int) -> int:
    """64-bit fingerprint of UTF-8 text: per bit, 1 if set in over half the shingle hashes.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer
    words than a shingle counts as one shingle; one without words gives 0.
    """
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    shingles = (map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
                if len(words) > shingle_words else [b" ".join(words)])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 60_000):
        bits = np.unpackbits(hashes[at:at + 60_000].view(np.uint8)).reshape(-1, 64)
        votes += np.add.reduce(bits, axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) per row of ``docs``; a null text counts as empty."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([simhash(t.as_py() or b"", shingle_words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(codes.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(of_batches, "doc_id long, fingerprint long"))


def gray_rank(code: Column) -> Column:
    """Position of a 64-bit code in the reflected binary (Gray) order."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def _block_masks(radius: int) -> list[int]:
    """Masks of every choice of three among ``radius + 3`` near-equal blocks of the 64 bits, as signed longs."""
    edges = [round(64 * i / (radius + 3)) for i in range(radius + 4)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in map(sum, combinations(blocks, 3))]


def _tree(codes: np.ndarray, bucket: np.ndarray) -> list[tuple]:
    """Levels of the index over codes in (bucket, Gray rank) order, leaves first.

    A level holds per node the one-bits and zero-bits that all codes below it
    share and its parent doesn't already hold, its parent, and its children.
    """
    levels, ones, zeros = [], codes, ~codes
    first = last = np.arange(len(codes))
    while True:
        start = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        place = np.arange(len(bucket)) - np.repeat(start, np.diff(np.r_[start, len(bucket)]))
        if not place.any():
            return [*levels, (ones, zeros, first, last)]
        runs = np.flatnonzero(place % FAN_OUT == 0)
        sizes = np.diff(np.r_[runs, len(bucket)])
        up_ones, up_zeros = np.bitwise_and.reduceat(ones, runs), np.bitwise_and.reduceat(zeros, runs)
        levels.append((ones & ~np.repeat(up_ones, sizes), zeros & ~np.repeat(up_zeros, sizes), first, last))
        ones, zeros, bucket, first, last = up_ones, up_zeros, bucket[runs], runs, runs + sizes - 1


def _within(codes: np.ndarray, bucket: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of codes of one bucket that differ in at most ``radius`` bits, a block of queries at a time."""
    levels = _tree(codes, bucket)
    roots = np.cumsum(np.r_[0, bucket[1:] != bucket[:-1]])
    for at in range(0, len(codes), QUERIES_AT_ONCE):
        query = np.arange(at, min(at + QUERIES_AT_ONCE, len(codes)))
        node, differences = roots[query], np.zeros(len(query), np.uint8)
        for depth in range(len(levels) - 1, -1, -1):
            ones, zeros, first, last = levels[depth]
            code = codes[query]
            differences = differences + np.bitwise_count((code & zeros[node]) | (~code & ones[node]))
            near = differences <= radius
            query, node, differences = query[near], node[near], differences[near]
            if depth:
                children = last[node] - first[node] + 1
                offset = np.arange(children.sum()) - np.repeat(np.cumsum(children) - children, children)
                node = np.repeat(first[node], children) + offset
                query, differences = np.repeat(query, children), np.repeat(differences, children)
        yield query[node < query], node[node < query]


def _group(codes: np.ndarray, bucket: np.ndarray, radius: int) -> np.ndarray:
    """Per code, the index of the first code of the group it is linked into within its bucket."""
    root = np.arange(len(codes))
    for a, b in _within(codes, bucket, radius):
        while (apart := root[a] != root[b]).any():
            a, b = a[apart], b[apart]
            np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
            while (root[root] != root).any():
                root = root[root]
    return root


def _bucket_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links that keep each bucket's groups connected, from rows in (bucket, Gray rank) order.

    Whole buckets are indexed together in runs of about ``BUCKET_ROWS_AT_ONCE``
    rows. A bucket fixes three blocks of bits, so its size has a ceiling
    whatever the corpus: two to the number of bits left.
    """

    def links(codes: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        bucket = np.cumsum(np.r_[0, (keys[1:] != keys[:-1]).any(axis=1)])
        shared = np.bincount(bucket)[bucket] > 1
        codes, bucket = codes[shared], bucket[shared]
        root = _group(codes.view(np.uint64), bucket, radius) if len(codes) else np.empty(0, np.int64)
        linked = root != np.arange(len(codes))
        return pa.RecordBatch.from_arrays([pa.array(codes[linked]), pa.array(codes[root[linked]])], ["a", "b"])

    codes, keys = np.empty(0, np.int64), np.empty((0, 2), np.int64)
    for batch in batches:
        codes = np.r_[codes, batch["fingerprint"].to_numpy()]
        keys = np.r_[keys, np.column_stack([batch["mask"].to_numpy(), batch["shared"].to_numpy()])]
        if len(codes) >= BUCKET_ROWS_AT_ONCE:
            whole = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1))
            if len(whole):
                cut = whole[-1] + 1
                yield links(codes[:cut], keys[:cut])
                codes, keys = codes[cut:], keys[cut:]
    if len(codes):
        yield links(codes, keys)


def fingerprint_links(codes: DataFrame, radius: int = 2) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that connect all within ``radius`` bits of each other.

    Following the pairs reaches exactly the fingerprints that steps of at most
    ``radius`` bits reach; not every such step is itself returned.
    """
    masks = F.explode(F.array(*map(F.lit, _block_masks(radius)))).alias("mask")
    buckets = (codes.select("fingerprint", masks)
               .withColumn("shared", F.col("fingerprint").bitwiseAND(F.col("mask"))))
    return (buckets.repartition("mask", "shared")
            .sortWithinPartitions("mask", "shared", gray_rank(F.col("fingerprint")))
            .mapInArrow(lambda batches: _bucket_links(batches, radius), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of ``docs``, fingerprint as a signed 64-bit number.

    Documents are linked where fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the least doc_id reachable over links. Null and empty
    texts share fingerprint 0. Repeated rows each get their row. A row without
    doc_id takes its group's id, null if no member has one. Only doc_id and
    text are read, so other columns never matter.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = components(fingerprint_links(distinct, radius)).withColumnsRenamed({"node": "fingerprint"})
    rooted = distinct.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = rooted.select("fingerprint", "root").join(least, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the least doc_id.

    All columns stay. Repeated rows of one doc_id count as one document.
    Rows without doc_id can't be named by a group and stay.
    """
    kept = (near_duplicates(docs, shingle_words, radius).where("doc_id = component_id")
            .select(F.col("component_id").alias("__kept_id")).distinct())
    named = docs.join(kept, F.col("doc_id") == F.col("__kept_id"), "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: doc_id, fingerprint in hex, component_id."""
    found = near_duplicates(table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
