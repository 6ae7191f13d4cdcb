"""Laws of sharding and of paragraph multiset fingerprints."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from contrail.llm import multiset_hash as mh
from contrail.llm import sharding


def placed(rows, shards=8):
    return sharding.shard_rows(rows, (F.xxhash64("text"), F.col("doc_id")), F.length(F.coalesce("text", F.lit(""))) + 1, shards)


def test_shards_are_even_although_a_third_of_rows_are_one_text(spark):
    rows = spark.range(6000).selectExpr("id AS doc_id", "if(id % 3 = 0, repeat('x', 100), repeat(char(97 + id % 26), id % 200)) AS text")
    size, slots = Counter(), defaultdict(list)
    for r in placed(rows).collect():
        size[r.shard] += len(r.text) + 1
        slots[r.shard].append(r.slot)
    assert max(size.values()) - min(size.values()) <= 2 * 201 + 0.002 * sum(size.values()) / 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 8


def test_few_copies_of_a_text_share_a_shard(spark):
    rows = spark.range(8000).selectExpr("id AS doc_id", "repeat(sha(string(id div 4)), 2) AS text")
    shards = defaultdict(set)
    for r in placed(rows).collect():
        shards[r.text].add(r.shard)
    assert len(shards) == 2000 and all(len(s) == 1 for s in shards.values())


def test_sharding_odd_rows(odd_docs, no_docs):
    found = placed(odd_docs)
    assert set(found.columns) == set(odd_docs.columns) | {"slot"}
    assert found.drop("shard", "slot").exceptAll(odd_docs.drop("shard")).count() == 0 and found.count() == 10
    assert placed(no_docs).count() == 0


def test_fingerprints_ignore_order_and_follow_edits():
    print_ = mh.fingerprint
    same = lambda a, b: np.array_equal(a[0], b[0]) and np.array_equal(a[1], b[1])
    assert same(print_("a b c\nd e f g\nh"), print_("h\na b c\nd e f g"))
    assert same(mh.inserted(print_("a\nb"), print_("c d e f")), print_("b\nc d e f\na"))
    assert same(mh.deleted(print_("a\nb\na"), print_("a")), print_("a\nb"))
    assert not same(print_("a\na\nb"), print_("a\nb")) and not same(print_(""), print_("\n"))


def test_every_document_meets_the_next_by_descending_id(spark, no_docs):
    ids = [*range(0, 9000, 7), 10**12, -5]
    rows = mh.with_next(spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string"))

    def pairs(batches):
        for frame in batches:
            frame["next"] = frame.doc_id.shift(-1)
            keep = ~frame.is_next & (frame.range == frame.range.shift(-1))
            yield frame[keep][["doc_id", "next"]].astype("int64")

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100000")
    found = {r.doc_id: r.next for r in rows.mapInPandas(pairs, "doc_id long, next long").collect()}
    down = sorted(ids, reverse=True)
    assert found == dict(zip(down, down[1:] + down[:1]))
    assert mh.with_next(no_docs).count() == 0
