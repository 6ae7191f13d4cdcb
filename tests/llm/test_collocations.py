"""Phrase counts and scores against plain counting in Python."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import collocations as co
from contrail.llm.corpus import table


def plain(docs, least, best=co.BEST):
    """The rows of ``collocations`` for (lang, text), counted phrase by phrase."""
    counts, total = {}, Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.setdefault(lang, Counter()).update(
                tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        candidates = {p for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q[i:i + k] for q in candidates for k in range(2, len(q)) for i in range(len(q) - k + 1) if f[q] >= f[q[i:i + k]]}
        rows = []
        for p in candidates - inside:
            score, _, l, r = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:best], 1):
            yield lang, rank, phrase.decode(), -a, l, r, total[lang], -score


def test_documents_equal_plain_counting(spark, sf001):
    docs = [tuple(r) for r in table(spark, sf001, "documents").select("lang", "text").collect()]
    assert sorted(map(tuple, co.document_collocations(spark, sf001).collect())) == sorted(plain(docs, co.LEAST))


# Texts made up for the test.
TEXTS = ["a b a b a b", "A\tB  c. d e", "new york new york; new\ryork city", "x", "", " . , ", None, "é É new york city hall was new", "\x1f   \x00 b",
         "one two three four five six seven", "one two three four five six", "two three four", "a a a a a a a a a a a"]


@pytest.mark.parametrize("least, best", [(1, 2000), (2, 2000), (3, 4)])
def test_odd_texts_equal_plain_counting(spark, least, best):
    docs = [(lang, text) for lang in ("en", None, "und", "fr") for text in TEXTS] + [("en", "new york " * 30_000)]
    rows = spark.createDataFrame([(lang, text, "x", 1) for lang, text in docs], "lang string, text string, phrase string, n int")
    assert sorted(map(tuple, co.collocations(rows, least, best).collect())) == sorted(plain(docs, least, best))


def test_empty_table(no_docs):
    assert co.collocations(no_docs).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, l, r = 10**15 + 7, 9 * 10**16 + 1, 10**16 + 3, 3 * 10**15 + 1
    counts = spark.createDataFrame([("en", "x", ["x"], l), ("en", "y", ["y"], r)], "lang string, phrase string, words array<string>, n long")
    phrase = spark.createDataFrame([("en", "x y", ["x", "y"], a)], counts.schema)
    scored = co.score_phrases(phrase, counts, counts.select("lang", F.lit(n).alias("n")).distinct())
    assert scored.first().score == 1000 * a * n // (l * r)


def test_edges_end_with_pieces_and_rare_pairs():
    ids, together = np.array([4, 5, 6, -1, 7, 8, 9, 4, 5, 6]), np.array([1, 1, 1, 1, 1, 1, 1, 0, 1], bool)
    assert co.edge_lengths(ids, together).tolist() == [3, 2, 1, 0, 4, 3, 2, 1, 2, 1]
    assert co.edge_lengths(np.array([-1]), np.zeros(0, bool)).tolist() == [0]
