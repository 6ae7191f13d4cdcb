"""Near-duplicate groups against brute force over all pairs."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from contrail.llm import near_duplicates as nd
from contrail.llm.components import components


def least_reachable(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in combinations(sorted(nodes), 2):
        if linked(a, b) and find(a) != find(b):
            root[max(find(a), find(b))] = min(find(a), find(b))
    return {n: find(n) for n in nodes}


def test_links_reach_exactly_what_brute_force_reaches(spark):
    rng = np.random.default_rng(3)
    near = lambda code: code ^ sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(1, 4)))
    codes = {0, 1, 2**64 - 1, *(int(c) for c in rng.integers(0, 2**63, 60))}
    for _ in range(500):
        codes.add(near(sorted(codes)[int(rng.integers(len(codes)))]))
    signed = {c - 2**64 if c >> 63 else c for c in codes}
    links = nd.fingerprint_links(spark.createDataFrame([(c,) for c in signed], "fingerprint long"))
    root = {r.node: r.root for r in components(links).collect()}
    assert {c: root.get(c, c) for c in signed} == least_reachable(signed, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 2)


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(0, 300)]
    hub = [(1000, 1000 + i) for i in range(1, 400)]
    found = {r.node: r.root for r in components(spark.createDataFrame([*chain, *hub, (7, 7), (None, 3)], "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 301)} | {1000 + i: 1000 for i in range(1, 400)}


def test_odd_rows(odd_docs, no_docs):
    found = nd.near_duplicates(odd_docs).collect()
    group = {r.doc_id: r.component_id for r in found if r.doc_id is not None}
    assert len(found) == 10
    assert group == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 7}
    assert nd.near_duplicates(no_docs).count() == 0


def test_keeping_one_per_group_keeps_columns_and_rows_without_id(odd_docs, no_docs):
    kept = nd.keep_one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 4, 5, 7, None, None]
    assert nd.keep_one_per_group(no_docs).count() == 0
