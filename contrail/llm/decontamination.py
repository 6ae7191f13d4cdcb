"""Documents that contain benchmark items, found by SimHash windows and checked exactly.

A document is compared with an item through windows of the item's own size in
five-word shingles, so a short item inside a long document still fills its
window. Steps, all in Spark's own functions:

1. number each text's shingles and look them up among the benchmark's; a
   shared shingle puts a window where the item would have to lie. A window
   that shares none has similarity 0 and is never built;
2. fingerprint windows and items by SimHash and join them on blocks of the
   fingerprint, one more than the radius: two fingerprints within the radius
   must agree on a whole block, so none is missed;
3. keep pairs whose shingles, weighted by how often they occur, are at least
   ``SIMILARITY`` alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.corpus import table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# At this similarity windows differ in about 10 of 64 bits, hardly ever in over 20; unrelated ones in about 32.
RADIUS = 20
BROADCAST_SHINGLES = 1_000_000


def shingle_codes(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Hash of every run of ``words`` words in order, ignoring case and everything but letters and digits."""
    runs = lambda found: F.when(F.size(found) >= words, F.transform(
        F.sequence(F.lit(1), F.size(found) - (words - 1)), lambda at: F.xxhash64(F.slice(found, at, words))))
    # An array of one binds the words to a name: written out in the inner function, they would be split anew per run.
    return F.transform(F.array(F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")), runs)[0]


def simhash(codes: Column) -> Column:
    """64-bit SimHash of an array of hashes: per bit, 1 if set in over half of them."""
    def with_bit(print_: Column, bit: Column) -> Column:
        votes = F.size(F.filter(codes, lambda code: F.getbit(code, bit) == 1))
        return F.when(2 * votes > F.size(codes), print_.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
                      ).otherwise(print_)

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), with_bit)


def fingerprint_blocks(print_: Column, radius: int) -> Column:
    """(block number, its bits) for ``radius + 1`` blocks that together cover the fingerprint."""
    edges = [round(64 * i / (radius + 1)) for i in range(radius + 2)]
    return F.array(*(F.struct(F.lit(i).alias("block"),
                              F.shiftrightunsigned(print_, low).bitwiseAND((1 << (high - low)) - 1).alias("bits"))
                     for i, (low, high) in enumerate(zip(edges, edges[1:]))))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shared over total weight of two arrays of hashes, each hash weighing as often as it occurs."""
    times = lambda codes, code: F.size(F.filter(codes, lambda other: other == code))
    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda total, code: total + F.least(times(a, code), times(b, code)))
    return shared / (F.size(a) + F.size(b) - shared)


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, radius: int = RADIUS) -> DataFrame:
    """(doc_id, item_id, similarity, first_word) for every benchmark item a document contains.

    ``first_word`` is where the best window starts, counted in words from 0.
    Texts and items under five words have no shingle and are never reported,
    nor are null texts. Repeated rows and items give one row per pair of ids;
    null ids count as an id. Only doc_id, item_id and text are read.
    """
    items = (benchmark.select("item_id", shingle_codes(F.col("text")).alias("item_codes"))
             .where("item_codes is not null").distinct())
    anchors = items.select(F.size("item_codes").alias("size"), F.posexplode("item_codes").alias("item_at", "code")).distinct()
    if anchors.count() <= BROADCAST_SHINGLES:
        anchors = F.broadcast(anchors)
    places = (docs.select("doc_id", shingle_codes(F.col("text")).alias("codes")).where("codes is not null")
              .select("doc_id", "codes", F.posexplode("codes").alias("at", "code"))
              .join(anchors, "code")
              .select("doc_id", "size", F.greatest(F.col("at") - F.col("item_at"), F.lit(0)).alias("first_word"), "codes"))
    windows = (places.select("doc_id", "size", "first_word", F.slice("codes", F.col("first_word") + 1, F.col("size")).alias("codes"))
               .groupBy("doc_id", "size", "first_word").agg(F.max("codes").alias("codes")))

    blocks = lambda of: F.inline(fingerprint_blocks(of, radius))
    printed = windows.withColumn("print", simhash(F.col("codes"))).select("*", blocks(F.col("print")))
    item_prints = (items.withColumn("size", F.size("item_codes")).withColumn("item_print", simhash(F.col("item_codes")))
                   .select("*", blocks(F.col("item_print"))))
    agree = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius
    first_agreeing = F.array_position(F.transform(
        F.arrays_zip(fingerprint_blocks(F.col("print"), radius).alias("a"), fingerprint_blocks(F.col("item_print"), radius).alias("b")),
        lambda pair: pair["a"] == pair["b"]), True) - 1
    return (printed.join(item_prints, ["size", "block", "bits"]).where(agree)
            .where(F.col("block") == first_agreeing)  # a pair may agree on many blocks; check it once
            .select("doc_id", "item_id", "first_word", weighted_similarity(F.col("codes"), F.col("item_codes")).alias("similarity"))
            .where(F.col("similarity") >= similarity)
            .groupBy("doc_id", "item_id")
            .agg(F.max("similarity").alias("similarity"), F.max_by("first_word", F.struct("similarity", -F.col("first_word"))).alias("first_word")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; rows without doc_id stay."""
    found = contaminated(docs, benchmark).select(F.col("doc_id").alias("__found_id")).distinct()
    return docs.join(found, F.col("doc_id") == F.col("__found_id"), "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (document, benchmark item) pair where the document contains the item."""
    return contaminated(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
