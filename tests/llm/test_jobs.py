"""Jobs over whole tables, compared with plain Python on odd documents, and the pipeline as a whole."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from contrail.llm import multiset_hash, secret_scan, sharding
from contrail.llm.corpus import table

# Credentials made up for the test.
TEXTS = ["", None, "plain words", "Password: hunter2hunter2 and token=abc", 'api_key="A1b2C3d4E5"; SECRET = short1', "AKIA" + "ABCD1234" * 2 + " AKIAshort",
         "deadbeef" * 3 + " " + "0123456789abcdef" * 5, "é" * 50 + "\npasswd:x1y2z3w4\n" + "é" * 7, "long text " * 30_000, "plain words"]
BASE = [("assign", r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
        ("access", r"(AKIA[A-Z0-9]+)", 20), ("hex", r"([0-9a-f]+)", 24)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, range string").write.parquet(f"{path}/documents.parquet")
    return path


def hexed(text):
    return sha256(text.encode()).hexdigest()


def test_shards_hold_every_document_once(spark, folder):
    rows = sharding.document_shards(spark, folder).collect()
    expected = {i * 3: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(TEXTS)}
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == expected and len(rows) == len(TEXTS)
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_fingerprints_of_documents_and_their_edited_texts(spark, folder):
    rows = {r.doc_id: r for r in multiset_hash.document_fingerprints(spark, folder).collect()}
    texts = [t or "" for t in TEXTS]
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        half, other = len(text) // 2, texts[i - 1]  # the next by descending id; after the lowest, the highest
        row, copy = rows[i * 3], text[:len(text) - half] + other[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hexed(copy))
        assert row.fingerprint == multiset_hash.spelled(multiset_hash.fingerprint(text))
        assert row.edited_fingerprint == multiset_hash.spelled(multiset_hash.fingerprint(copy))
        assert 0 <= row.near_next <= 1 and (row.near_edited == 1 or copy != text)


def test_base_secrets_of_documents(spark, folder):
    for row in secret_scan.secret_spans(spark, folder).collect():
        text, spans = TEXTS[row.doc_id // 3] or "", []
        for order, (kind, pattern, least) in enumerate(BASE):
            spans += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[1]) >= least]
        names = [name for *_, name in sorted(spans)]
        counts = Counter(name.split(":")[0] for name in names)
        assert (row.n_assign, row.n_access, row.n_hex) == (counts["assign"], counts["access"], counts["hex"])
        assert row.base_sha256 == hexed(",".join(names)) and set(names) <= set(row.spans.split(",") if row.spans else [])


def test_pipeline_takes_missing_and_repeated_ids(spark, smoke, tmp_path):
    docs = table(spark, smoke, "documents")
    plain = docs.where("lang = 'en' AND n_chars BETWEEN 500 AND 2000").limit(40)
    odd = plain.limit(3).selectExpr("CAST(NULL AS LONG) AS doc_id", "concat(text, ' once more')", "lang", "source", "n_chars")
    docs.union(odd).union(plain).union(plain.limit(1).selectExpr("-1L", "CAST(NULL AS STRING)", "lang", "source", "n_chars")).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        table(spark, smoke, name).write.parquet(f"{tmp_path}/{name}.parquet")
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    ids = [r.doc_id for r in tokens.select("doc_id").collect() if r.doc_id is not None]
    assert tokens.columns == ["doc_id", "token_ids"] and len(ids) == len(set(ids)) > 50
