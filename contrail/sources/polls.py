"""Landed feed responses: triage each poll and decode its snapshot into typed vectors.

A snapshot body is ``{"time": T, "states": [[...], ...]}`` where element i of
each vector is field i of the declared raw layout. Bodies are parsed once, on
the executors, into Spark's VARIANT type; positional fields are then read with
``try_variant_get``, whose casts are exactly the lenient coercion wanted: a
numeric text becomes a number, a fraction in an integer field is truncated, an
out-of-range or unparseable cell becomes null and the row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions import duckdb_sql as sql
from contrail.functions.validity import AIRCRAFT_ID_PATTERN
from contrail.schemas import POLL, STATE_VECTOR, type_spelling

OUTCOMES = ["ok", "empty", "rate_limited", "error", "malformed"]

# A JSON object starts with "{" after optional JSON white space.
_OBJECT_START = r"^[ \t\r\n]*\{"


def read_polls(spark: SparkSession, path: str, streaming: bool = False, file_glob: str | None = None,
               max_files: int | None = None) -> DataFrame:
    """Landed polls with the declared schema, as a batch or a stream."""
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(POLL)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if streaming and max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _states(doc: Column) -> tuple[Column, Column]:
    """(states as a variant, states as an array of variants or null)."""
    return (F.variant_get(doc, "$.states", "variant"),
            F.try_variant_get(doc, "$.states", "array<variant>"))


def with_outcome(polls: DataFrame) -> DataFrame:
    """Add ``_states`` (array of vectors, ok polls only), ``outcome`` and ``vector_count``.

    429 is rate limited and any other non-200 status an error, whatever the
    body. A 200 whose body is not a JSON object, or whose ``states`` is neither
    an array nor null, is malformed; missing, null or empty ``states`` is empty.
    An object that names a key twice is malformed too: it doesn't say which of
    the two values is meant.
    """
    status, body = F.col("status_code"), F.col("body")
    # Parsed as the first of two array elements, so that text after the object makes the whole unparseable or too long.
    pair = F.try_parse_json(F.when(status == 200, F.concat(F.lit("["), body, F.lit(",0]"))))
    parsed = polls.withColumn("_pair", F.try_variant_get(pair, "$", "array<variant>"))
    parsed = parsed.withColumn("_doc", F.when(F.size("_pair") == 2, F.col("_pair")[0])).drop("_pair")
    st, arr = _states(F.col("_doc"))
    outcome = (F.when(status == 429, "rate_limited")
               .when(status != 200, "error")
               .when(body.isNull() | F.col("_doc").isNull() | ~F.regexp_like(body, F.lit(_OBJECT_START)),
                     "malformed")
               .when(st.isNull() | F.is_variant_null(st), "empty")
               .when(arr.isNull(), "malformed")
               .when(F.size(arr) == 0, "empty")
               .otherwise("ok"))
    parsed = parsed.withColumn("outcome", outcome)
    parsed = parsed.withColumn("_states", F.when(F.col("outcome") == "ok", arr))
    return (parsed.withColumn("vector_count", F.coalesce(F.size("_states"), F.lit(0)).cast("int"))
            .drop("_doc"))


def triage(polls: DataFrame) -> DataFrame:
    """One row per poll: its status, outcome and number of vectors."""
    return with_outcome(polls).select("poll_id", "status_code", "outcome", "vector_count")


def _vectors(polls: DataFrame) -> DataFrame:
    """One row per element of ``states`` of each ok poll: poll_id, vector_index, element."""
    return (with_outcome(polls).filter(F.col("outcome") == "ok")
            .select("poll_id", F.posexplode("_states").alias("vector_index", "_v")))


def _cell(value: Column, path: str, kind: str) -> Column:
    """A cell cast leniently to a declared type; null if it can't be.

    Text that only a programming language reads as a number, such as ``1d``
    or ``0x1p3``, is no number.
    """
    cast = F.try_variant_get(value, path, kind)
    if kind not in ("double", "bigint", "int"):
        return cast
    text = F.try_variant_get(value, path, "string")
    return F.when(~F.coalesce(F.regexp_like(text, F.lit(r"(?i)[0-9.]\s*[df]\s*$|^\s*[+-]?0x")), F.lit(False)), cast)


def typed_fields(vector: Column) -> list[Column]:
    """Element i of the vector as declared field i; missing or uncastable cells null."""
    return [_cell(vector, f"$[{i}]", type_spelling(f.dataType).lower()).alias(f.name)
            for i, f in enumerate(STATE_VECTOR.fields)]


def decode(polls: DataFrame, with_position: bool = True) -> DataFrame:
    """Typed state vectors of all ok polls, one row per element of ``states``.

    Surplus elements are ignored, missing ones null, and an element that is not
    an array gives a row of nulls; nothing is dropped or deduplicated.
    """
    vec = _vectors(polls)
    lead = [F.col("poll_id"), F.col("vector_index").cast("int")] if with_position else []
    return vec.select(*lead, *typed_fields(F.col("_v")))


def coercion_failures(polls: DataFrame) -> DataFrame:
    """Cells present in the JSON (not null) at positions 0-16 that decode to null.

    ``raw`` is the cell's JSON text. Agrees cell for cell with ``decode``,
    because it applies the same cast.
    """
    cells = (_vectors(polls)
             .select("poll_id", F.col("vector_index").cast("int").alias("vector_index"),
                     F.posexplode(F.try_variant_get("_v", "$", "array<variant>")).alias("pos", "cell"))
             .filter((F.col("pos") < len(STATE_VECTOR.fields)) & ~F.is_variant_null("cell")))
    failed = None
    name = None
    for i, f in enumerate(STATE_VECTOR.fields):
        is_null = _cell(F.col("cell"), "$", type_spelling(f.dataType).lower()).isNull()
        failed = F.when(F.col("pos") == i, is_null) if failed is None else failed.when(F.col("pos") == i, is_null)
        name = F.when(F.col("pos") == i, F.lit(f.name)) if name is None else name.when(F.col("pos") == i, F.lit(f.name))
    return (cells.filter(failed)
            .select("poll_id", "vector_index", name.alias("field"), F.to_json("cell").alias("raw")))


def snapshot_changes(polls: DataFrame) -> DataFrame:
    """Which aircraft appeared or vanished at each ok poll, compared with the ok poll before.

    ``since`` is the time of the aircraft's previous change. Polls are
    numbered without their bodies, and an aircraft's presence is a list of
    those numbers, so a change is a gap in it; no two skies are compared.
    """
    vectors = _vectors(polls).select("poll_id", _cell(F.col("_v"), "$[0]", "string").alias("icao24"))
    seen = vectors.where(F.col("icao24").rlike(AIRCRAFT_ID_PATTERN)).distinct()
    in_order = Window.orderBy("requested_at", "poll_id")
    numbered = (with_outcome(polls).where("outcome = 'ok'").select("poll_id", "requested_at")
                .withColumn("number", F.row_number().over(in_order)))
    visits = Window.partitionBy("icao24").orderBy("number")
    present = seen.join(numbered, "poll_id").select(
        "icao24", "number", F.lag("number").over(visits).alias("before"), F.lead("number").over(visits).alias("after"))
    changes = present.select("icao24", F.inline(F.array_compact(F.array(
        F.when(F.coalesce(F.col("before") != F.col("number") - 1, F.lit(True)), F.struct("number", F.lit("appeared").alias("change"))),
        F.when(F.coalesce(F.col("after") != F.col("number") + 1, F.lit(True)),
               F.struct((F.col("number") + 1).alias("number"), F.lit("vanished").alias("change")))))))
    return (changes.join(numbered, "number")  # an aircraft still there at the last poll has not vanished
            .select("poll_id", "requested_at", "icao24", "change", F.lag("requested_at").over(visits).alias("since")))


def _utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding an instant, without the session time zone."""
    s = F.unix_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(3600)))


def ingest_counts(polls: DataFrame) -> DataFrame:
    """Per UTC hour of polling: polls by outcome and vectors fetched."""
    t = with_outcome(polls).select(_utc_hour_start(F.col("requested_at")).alias("poll_hour"),
                                   "outcome", "vector_count")
    return t.groupBy("poll_hour").agg(
        F.count(F.lit(1)).alias("polls"),
        *[F.count_if(F.col("outcome") == o).alias(f"{o}_polls") for o in OUTCOMES],
        F.sum("vector_count").cast("bigint").alias("vectors"),
    )


def _body_digest() -> Column:
    return F.concat(F.sha2(F.col("body"), 256), F.lit(":"), F.length("body").cast("string"))


def poll_replays(polls: DataFrame) -> DataFrame:
    """Ok polls whose body repeats an earlier ok poll's body byte for byte.

    Bodies are compared by SHA-256 digest plus length, computed where the body
    is read, so the large texts never cross a shuffle; only (digest, poll)
    pairs do. Identical 200 bodies always share an outcome, so the earliest
    poll per digest is found over all 200 polls without parsing them, and the
    bodies are parsed once, for the outcome of each poll.
    """
    first = (polls.filter(F.col("status_code") == 200)
             .groupBy(_body_digest().alias("digest"))
             .agg(F.min(F.struct("requested_at", "poll_id")).alias("first")))
    ok = (with_outcome(polls).filter(F.col("outcome") == "ok")
          .select("poll_id", "requested_at", _body_digest().alias("digest")))
    return (ok.join(first, "digest").filter(F.col("poll_id") != F.col("first.poll_id"))
            .select("poll_id", "requested_at", F.col("first.poll_id").alias("first_poll_id")))


# Reference SQL (DuckDB, over the landed polls as view ``polls``).

POLL_TRIAGE_SQL = f"SELECT poll_id, status_code, outcome, vector_count FROM ({sql.TRIAGED_POLLS})"

INGEST_COUNTS_SQL = f"""
SELECT {sql.instant('floor(epoch(requested_at) / 3600) * 3600')} AS poll_hour, count(*) AS polls,
       count(*) FILTER (WHERE outcome = 'ok') AS ok_polls, count(*) FILTER (WHERE outcome = 'empty') AS empty_polls,
       count(*) FILTER (WHERE outcome = 'rate_limited') AS rate_limited_polls,
       count(*) FILTER (WHERE outcome = 'error') AS error_polls,
       count(*) FILTER (WHERE outcome = 'malformed') AS malformed_polls,
       CAST(sum(vector_count) AS BIGINT) AS vectors
FROM ({sql.TRIAGED_POLLS}) GROUP BY 1
"""

POLL_REPLAYS_SQL = f"""
WITH o AS (SELECT poll_id, timezone('UTC', requested_at) AS requested_at, body
           FROM ({sql.TRIAGED_POLLS}) WHERE outcome = 'ok'),
f AS (SELECT poll_id, requested_at,
             first_value(poll_id) OVER (PARTITION BY body ORDER BY requested_at, poll_id) AS first_poll_id
      FROM o)
SELECT * FROM f WHERE poll_id <> first_poll_id
"""
