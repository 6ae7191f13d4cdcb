"""Licence names and notices against a plain scan in Python."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from contrail.llm import license_scan as ls
from contrail.llm.corpus import table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(doc_id, text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words, places, names = WORD.findall(text), [], set()
    for phrase, label in ls.PHRASES.items():
        of = phrase.split()
        at = [i for i in range(len(words)) if words[i:i + len(of)] == of]
        places += at
        names |= {label} if at else set()
    labels, score = set(names), 0.0
    for block in re.split(r"\n[ \t\r]*\n", text):
        inside = WORD.findall(block)
        pairs = {f"{a} {b}" for a, b in zip(inside, inside[1:])}
        for label, notice in ls.NOTICES:
            wanted = set(ls.word_pairs(notice))
            if len(pairs & wanted) / len(wanted) >= 0.8:
                labels.add(label)
                score = max(score, len(pairs & wanted) / len(wanted))
    return (doc_id, len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(names)),
            ",".join(sorted(labels)), round(score, 9))


def found(spark, folder):
    return Counter((*r[:-1], round(r[-1], 9)) for r in map(tuple, ls.document_licenses(spark, folder).collect()))


def test_documents_equal_a_plain_scan(spark, sf001):
    docs = table(spark, sf001, "documents").select("doc_id", "text").collect()
    assert found(spark, sf001) == Counter(plain(*d) for d in docs)


# Texts made up for the test.
TEXTS = [
    None, "", " \n\n ", "mit license", "MIT LICENSE mit-license, mit\nlicense; permit license mit licenses éMIT license",
    "The Apache License and the General  Public\tLicense. General public license", "x" * 200_000 + " MIT license",
    "Released under the MIT\nLicense.", "Released under the\n\nMIT License.", "Released under the BSD License.",
    "In short: licensed under version 2.0 of the Apache License, Version 2.0!", "Redistribution and use in source and binary forms, with or "
    "without modification, are allowed provided that the following conditions are met:", "licensed under cc by-nc 4.0", "licensed under cc by 4.0",
    "mit license mit license mit", "KMIT license \U0001f600MIT license",
]


def test_odd_texts_equal_a_plain_scan(spark, no_docs, tmp_path):
    rows = [(i, t, "x", "y") for i, t in enumerate(TEXTS)] + [(None, "mit license", "x", "y"), (1, "", "x", "y"), (1, "", "x", "y")]
    spark.createDataFrame(rows, "doc_id long, text string, row string, pairs string").write.parquet(f"{tmp_path}/odd/documents.parquet")
    assert found(spark, f"{tmp_path}/odd") == Counter(plain(*r[:2]) for r in rows)
    no_docs.write.parquet(f"{tmp_path}/none/documents.parquet")
    assert not found(spark, f"{tmp_path}/none")


@pytest.mark.parametrize("contained", [0.5, 0.8, 1.0])
def test_the_join_finds_every_block_over_the_threshold(spark, contained):
    notices = [("first", "a b c d e f a c e b"), ("second", "f e d c b a d"), ("third", "a a b b c c")]
    letters = [f"{a} {b}" for a in "abcdef" for b in "abcdef"]
    some = lambda i: ls.word_pairs(notices[i % 3][1])[i // 3 % 5:] + [letters[(i * k * 7 + k * k) % 36] for k in range(i % 7)]
    rows = [(i, 0, sorted(set(some(i)))) for i in range(300)]
    blocks = spark.createDataFrame(rows, "row long, block int, pairs array<string>")
    expected = {(i, label) for i, _, pairs in rows for label, text in notices
                if len({*pairs} & {*ls.word_pairs(text)}) >= contained * len(ls.word_pairs(text)) - 1e-9}
    assert {(r.row, r.label) for r in ls.quoted_notices(blocks, notices, contained).collect()} == expected and expected


def test_the_main_path_is_native(spark, smoke):
    plan = ls.document_licenses(spark, smoke)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "ExistingRDD" not in plan
