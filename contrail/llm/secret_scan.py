"""Secrets in text, with weak candidates confirmed by the other parts of their credential.

Some patterns are telling on their own: a password assignment, a cloud access
key, a long hexadecimal token. Others are not: a user name, an endpoint's
address or a bare random-looking string is harmless until it stands beside the
part that completes it. Those weak candidates are interval-joined with all
parts in their scope (the same paragraph, within ``REACH`` characters) and
reported only if a part that complements them is there.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.corpus import table

REACH = 300
ROWS_AT_ONCE = 500
MASK = "[SECRET]"

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
USER = re.compile(r"""(?i:\b(?:user(?:name)?|login|account|client_id))["']?\x20*[:=]\x20*["']?[\w.@-]{3,}""", re.A)
RANDOM = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}={0,2}")
ENDPOINT = re.compile(r"""\b[A-Za-z][A-Za-z0-9+.-]{1,15}://[^\s"'<>|]+""", re.A)
PARAGRAPH = re.compile(r"\n[ \t\r]*\n")

# The part of a credential that each kind of span can be, and the parts that confirm a weak one.
PART = {"assign": "secret", "access": "identifier", "hex": "secret",
        "user": "identifier", "random": "secret", "endpoint": "endpoint"}
CONFIRMED_BY = {"user": ("secret",), "random": ("identifier", "endpoint"), "endpoint": ("secret",)}
STRONG = ("assign", "access", "hex")
KINDS = tuple(PART)


class Span(NamedTuple):
    """A finding: its kind and its place in code points, end exclusive."""

    kind: str
    start: int
    end: int


def _strong(text: str) -> Iterator[Span]:
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        yield from (Span("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6)
    yield from (Span("access", *m.span()) for m in ACCESS.finditer(text))
    yield from (Span("hex", *m.span()) for m in HEX.finditer(text))


def _weak(text: str) -> Iterator[Span]:
    if "://" in text:
        yield from (Span("endpoint", *m.span()) for m in ENDPOINT.finditer(text))
    if "=" in text or ":" in text:
        yield from (Span("user", *m.span()) for m in USER.finditer(text))
    for m in RANDOM.finditer(text):
        if re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0]) and re.search("[0-9]", m[0]):
            yield Span("random", *m.span())


def _confirmed(text: str, weak: list[Span], strong: list[Span]) -> Iterator[Span]:
    """Weak spans with a complementary part in their scope, itself outside the weak span.

    Parts may lie inside the weak span or in each other. So the first start
    after the span and the last end before it decide, found by binary search.
    """
    breaks = [m.start() for m in PARAGRAPH.finditer(text)]
    edges: dict[str, tuple[list[int], list[int]]] = {part: ([], []) for part in PART.values()}
    for span in strong + weak:
        for places, at in zip(edges[PART[span.kind]], (span.start, span.end)):
            places.append(at)
    for places in edges.values():
        places[0].sort()
        places[1].sort()
    for span in weak:
        scope = bisect_left(breaks, span.start)
        for part in CONFIRMED_BY[span.kind]:
            starts, ends = edges[part]
            after, before = bisect_left(starts, span.end), bisect_right(ends, span.start)
            beside = [*starts[after:after + 1], *ends[max(before - 1, 0):before]]
            if any(span.start - REACH <= at <= span.end + REACH and bisect_left(breaks, at) == scope for at in beside):
                yield span
                break


def find(text: str) -> list[Span]:
    """All findings in a text by start, then kind; strong ones always, weak ones only if confirmed.

    A weak span that overlaps a strong one adds nothing and is left out.
    """
    strong = sorted(_strong(text), key=lambda s: s.start)
    starts, reached = [s.start for s in strong], [0, *accumulate((s.end for s in strong), max)]
    weak = [w for w in _weak(text) if reached[bisect_left(starts, w.end)] <= w.start]
    return sorted([*strong, *_confirmed(text, weak, strong)], key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def mask(text: str) -> str:
    """``text`` with every finding replaced by ``MASK``; overlapping findings become one."""
    kept, at = [], 0
    for _, start, end in find(text):
        if start >= at:
            kept += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*kept, text[at:]])


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) per row of ``docs``, spans an array of (kind, start, end) in text order.

    Null and empty texts have an empty array; repeated rows stay repeated and
    a null doc_id stays null. Only doc_id and text are read.
    """
    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[s._asdict() for s in find(t)] for t in texts], dtype=object)

    return docs.select(F.col("doc_id").cast("long"), spans(F.coalesce("text", F.lit(""))).alias("spans"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets in ``text`` masked and ``n_chars``, if present, brought up to date.

    Every row and column stays; null texts stay null.
    """
    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                texts = [None if t is None else mask(t) for t in part["text"].to_pylist()]
                columns = dict(zip(part.schema.names, part.columns))
                columns["text"] = pa.array(texts, part["text"].type)
                if "n_chars" in columns:
                    kept = zip(texts, columns["n_chars"].to_pylist())
                    columns["n_chars"] = pa.array([n if t is None else len(t) for t, n in kept], columns["n_chars"].type)
                yield pa.RecordBatch.from_arrays([*columns.values()], [*columns])

    return docs.mapInArrow(masked, docs.schema)


def _spelled(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts per strong kind, a digest of the strong spans, and all spans."""
    found = find_secrets(table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    strong = F.filter("spans", lambda s: s["kind"].isin(*STRONG))
    return found.select("doc_id", *map(count, STRONG),
                        F.sha2(_spelled(strong).cast("binary"), 256).alias("base_sha256"),
                        _spelled(F.col("spans")).alias("spans"))
