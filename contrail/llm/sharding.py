"""Splitting a corpus into shards of near-equal size by histogram sort.

Rows are ordered by a key, and a shard is a range of it. Where the ranges
split is found by counting: each round adds up the exact bytes in 256 equal
steps of the key around every splitter still open, and narrows in on the step
that holds its target, until all splitters are within tolerance. Only then do
rows move, once, straight to their shard.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.corpus import stored, table

SHARDS = 8
TOLERANCE = 0.001  # of a shard's bytes
TOGETHER = 0.01  # rows equal in the first part of the key share a shard up to this part of its bytes
SLOT_RANGE_ROWS = 50_000
SIGN = 1 << 63
KEY_BYTES = 16


def _digit(at: int) -> Column:
    """Byte ``at`` of the 128-bit key, most significant first, so that digits sort as the key does."""
    part = F.col("key_high" if at < 8 else "key_low").bitwiseXOR(F.lit(-SIGN))
    return F.shiftrightunsigned(part, 56 - 8 * (at % 8)).bitwiseAND(255).cast("int")


def splitters(keyed: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """Unsigned 128-bit key values that split ``keyed`` (key_high, key_low, size) into near-equal bytes.

    The driver sees at most 256 sums per open splitter and round. Rows with
    one and the same key can't be split, and small groups with the same
    ``key_high`` are not; there the nearer edge is taken.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    allowed = tolerance * total / shards
    waiting = {i: ((), 0) for i in range(1, shards)} if total else {}
    found = {}
    for at in range(KEY_BYTES):
        if not waiting:
            break
        prefixes = {prefix for prefix, _ in waiting.values()}
        inside = reduce(or_, (reduce(lambda a, b: a & b, (_digit(i) == d for i, d in enumerate(p)), F.lit(True)) for p in prefixes))
        sums = (keyed.where(inside).groupBy(*(_digit(i).alias(f"d{i}") for i in range(at + 1)))
                .agg(F.sum("size").alias("bytes")).collect())
        steps = sorted((tuple(row)[:-1], row["bytes"]) for row in sums)
        for shard, (prefix, below) in list(waiting.items()):
            target = total * shard / shards
            for digits, size in (step for step in steps if step[0][:-1] == prefix):
                if below + size > target:
                    break
                below += size
            first = int.from_bytes(bytes(digits).ljust(KEY_BYTES, b"\0"), "big")
            before, after = target - below, below + size - target
            one_group = at == KEY_BYTES // 2 - 1 and size <= TOGETHER * total / shards
            if min(before, after) <= allowed or one_group or at == KEY_BYTES - 1:
                found[shard] = first if before <= after else first + (1 << 8 * (KEY_BYTES - 1 - at))
                del waiting[shard]
            else:
                waiting[shard] = (*prefix, digits[-1]), below
    return [found[i] for i in sorted(found)]


def _reaches(splitter: int) -> Column:
    """Whether a row's key is at or above a splitter."""
    if splitter >> 128:
        return F.lit(False)
    high, low = (splitter >> 64) - SIGN, (splitter & (1 << 64) - 1) - SIGN
    return (F.col("key_high") > high) | ((F.col("key_high") == high) & (F.col("key_low") >= low))


def shard_rows(rows: DataFrame, key: tuple[Column, Column], size: Column, shards: int = SHARDS) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's gapless number in its shard.

    ``key`` is two 64-bit numbers, the second breaking ties of the first; a
    null counts as 0. Rows equal in the first stay together unless they make
    up more than a hundredth of a shard. Columns of ``rows`` named shard or slot are replaced.
    """
    names = [name for name in rows.columns if name not in ("shard", "slot")]
    keyed = stored(rows.select(F.struct(*names).alias("row") if names else F.struct(F.lit(0)).alias("row"),
                               F.coalesce(key[0], F.lit(0)).cast("long").alias("key_high"),
                               F.coalesce(key[1], F.lit(0)).cast("long").alias("key_low"),
                               F.coalesce(size, F.lit(0)).cast("long").alias("size")), "shard-keys")
    shard = reduce(lambda a, b: a + b, (_reaches(s).cast("int") for s in splitters(keyed, shards)), F.lit(0))
    # Slots are numbered in ranges of bounded length, each starting where the ones before it end.
    ranges = keyed.count() // (shards * SLOT_RANGE_ROWS) + 1
    placed = keyed.select("row", "key_low", shard.alias("shard"), F.pmod(F.xxhash64("key_low", "key_high"), F.lit(ranges)).alias("range"))
    lengths = placed.groupBy("shard", "range").agg(F.count("*").alias("length"))
    starts = lengths.selectExpr("shard", "range", "sum(length) OVER (PARTITION BY shard ORDER BY range) - length AS start")
    numbered = placed.selectExpr("*", "row_number() OVER (PARTITION BY shard, range ORDER BY key_low) - 1 AS place")
    return (numbered.join(starts, ["shard", "range"])
            .select("row.*", "shard", (F.col("start") + F.col("place")).alias("slot")).select(*names, "shard", "slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every document, shards near equal in UTF-8 bytes plus one per row.

    Documents are ordered by a hash of their text, so copies share a shard as
    far as its size allows. Only digests travel, not texts.
    """
    text = F.coalesce("text", F.lit(""))
    digests = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"))
    placed = shard_rows(digests, (F.col("text_hash"), F.col("doc_id")), F.col("size"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"),
                         F.lit(None).cast("int").alias("grown_shard"))
