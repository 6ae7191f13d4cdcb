"""Roots and proofs against a plain tree built in Python."""

from __future__ import annotations

import zlib
from collections import Counter
from hashlib import sha256

import pytest

from contrail.llm import merkle_manifest as mm
from contrail.llm.corpus import table


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """(root, per leaf its runs: own place in the run, and the run), level by level."""
    paths, owner = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(owner):
            paths[leaf].append((at % 16, nodes[at // 16 * 16:at // 16 * 16 + 16]))
        owner = [at // 16 for at in owner]
        nodes = [h(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def expected(docs):
    """The rows of ``document_proofs`` for (doc_id, source, lang, n_chars, text)."""
    spelled = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf_of = lambda d, text: h(*map(spelled, (*d[:4], text)))
    lower = lambda t: t and "".join(c.lower() if "A" <= c <= "Z" else c for c in t)
    groups = {}
    for d in docs:
        groups.setdefault(d[1], []).append(d)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        rows = sorted(groups[name], key=lambda d: (d[0] is not None, d[0] or 0, leaf_of(d, d[4])))
        trees[name] = rows, *plain_tree([leaf_of(d, d[4]) for d in rows])
    root, tops = plain_tree([trees[name][1] for name in names])
    for name, top in zip(names, tops):
        rows, subroot, paths = trees[name]
        for d, path in zip(rows, paths):
            leaf, proof = leaf_of(d, d[4]), ""
            checked = d[0] is not None and zlib.crc32(str(d[0]).encode()) % 5 == 0
            now = leaf_of(d, lower(d[4])) if checked else leaf
            for at, run in path + top:
                proof += "".join(run[:at] + run[at + 1:])
                now = h(*run[:at], now, *run[at + 1:])
            yield d[0], leaf, subroot, root, h(proof), now, now == root


@pytest.mark.parametrize("leaves", [1, 2, 15, 16, 17, 255, 256, 257, 273, 4095, 4096])
def test_places_in_the_log(leaves):
    names = [h(str(i)) for i in range(leaves)]
    height = mm.height_of(leaves)
    log = mm.append_log(names, height)
    root, paths = plain_tree(names)
    assert log[-1] == root and [log[mm.place(0, i, i + 1)] for i in range(leaves)] == names
    assert mm.paths(log, leaves, height) == [tuple(("".join(r[:i]), "".join(r[i + 1:])) for i, r in path) for path in paths]


def test_tables_equal_the_plain_tree(spark, tmp_path):
    rows = [(i * 7 % 1009, None if i % 50 == 0 else "é" if i % 3 else f"s{i % 40}", None if i % 4 else "en", i, "Text %d" % i) for i in range(900)]
    rows += [(1, "é", "en", None, None), (1, "é", "en", None, None), (1, "é", "en", None, ""), (None, None, None, None, None), (2, "", "", 0, "x" * 100_000)]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").selectExpr(
        "*", "1 AS leaf", "2 AS tree", "'x' AS digest").write.parquet(f"{tmp_path}/documents.parquet")
    found = Counter(map(tuple, mm.document_proofs(spark, str(tmp_path), levels=1).collect()))
    assert found == Counter(expected(rows))


def test_documents_equal_the_plain_tree(spark, smoke, sf001):
    for folder in (smoke, sf001):
        docs = [tuple(r) for r in table(spark, folder, "documents").select("doc_id", "source", "lang", "n_chars", "text").collect()]
        assert Counter(map(tuple, mm.document_proofs(spark, folder).collect())) == Counter(expected(docs))


def test_empty_table(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert mm.document_proofs(spark, str(tmp_path)).count() == 0
