"""Benchmark leaks against brute force over every window of every document."""

from __future__ import annotations

import random
import re
from collections import Counter

from contrail.llm import decontamination


def codes(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]


def alike(a, b):
    shared = sum((Counter(a) & Counter(b)).values())
    return shared / (len(a) + len(b) - shared)


def test_finds_what_every_window_would(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    items = {i: [word() for _ in range(rng.randrange(12, 45))] for i in range(12)}
    docs = {}
    for n in range(120):
        item = items[n % 12][:]
        for _ in range(n % 4):  # none to three changed words
            item[rng.choice([0, 1, -1, -2, rng.randrange(len(item))])] = word()
        docs[n] = " ".join([*(word() for _ in range(rng.randrange(60))), *item, *(word() for _ in range(rng.randrange(60)))]).title()
    expected = {(d, i) for d, text in docs.items() for i, item in items.items() for c, own in [(codes(text), codes(" ".join(item)))]
                if max((alike(c[s:s + len(own)], own) for s in range(len(c))), default=0) >= 0.8}
    found = decontamination.contaminated(spark.createDataFrame(docs.items(), "doc_id long, text string"),
                                         spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert 40 < len(expected) < 120


def test_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, None), (2, ""), (3, "one two"), (None, "No id here, but words enough to count as text"),
                                   (4, "text that goes on and on a long text that goes")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.contaminated(odd_docs, items).collect()} == {(None, None), (4, 4)}
    kept = decontamination.drop_contaminated(odd_docs, items)
    assert kept.columns == odd_docs.columns and kept.count() == 9
    assert decontamination.contaminated(no_docs, items).count() == 0
    assert decontamination.contaminated(odd_docs, items.limit(0)).count() == 0
