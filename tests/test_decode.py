"""Poll triage, positional decoding and lenient cell coercion."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from contrail.plans import publish, reports, tables_dir
from contrail.schemas import POLL, STATE_VECTOR_COLUMNS
from contrail.sources import polls

T0 = dt.datetime(2026, 6, 1, 0, 0, 0)

FULL = ["abc123", "CS1     ", "Valdoria", 1780272000, 1780272005, 10.5, 20.25, 1000.0, False, 200.0,
        90.0, 1.5, [1, 2], 1010.0, "7700", False, 0]


def _poll(pid, status, body):
    return (pid, T0 + dt.timedelta(seconds=pid), status, body)


@pytest.fixture(scope="module")
def edge_polls(spark):
    # Made-up feed responses covering every triage outcome and odd vector shapes.
    rows = [
        _poll(1, 200, json.dumps({"time": 1, "states": [FULL, FULL]})),
        _poll(2, 200, '{"states": []}'),
        _poll(3, 200, "{}"),
        _poll(4, 200, '{"states": null}'),
        _poll(5, 200, "{oops"),
        _poll(6, 429, "Too many requests"),
        _poll(7, 503, "<html>503</html>"),
        _poll(8, 200, json.dumps({"states": [FULL + ["extra"]]})),
        _poll(9, 200, json.dumps({"states": [FULL[:16]]})),
        _poll(10, 200, '{"states": [5]}'),
        _poll(11, 200, None),
        _poll(12, 200, "[1, 2]"),
        _poll(13, 200, '{"states": 7}'),
        _poll(14, 500, None),
        _poll(15, 200, '{"states": [["x", null, 7700, "12.5", 1.9, -1.9, "NaN", "abc", true, 1, '
                       '"2", "1.9", [1,null,3], 1099511627776, 1704067200.5, 0, "x"]]}'),
    ]
    return spark.createDataFrame(rows, POLL)


EXPECTED = {1: ("ok", 2), 2: ("empty", 0), 3: ("empty", 0), 4: ("empty", 0), 5: ("malformed", 0),
            6: ("rate_limited", 0), 7: ("error", 0), 8: ("ok", 1), 9: ("ok", 1), 10: ("ok", 1),
            11: ("malformed", 0), 12: ("malformed", 0), 13: ("malformed", 0), 14: ("error", 0), 15: ("ok", 1)}


def test_triage_outcomes(edge_polls):
    got = {r.poll_id: (r.outcome, r.vector_count) for r in polls.triage(edge_polls).collect()}
    assert got == EXPECTED


def test_decode_binds_positions_leniently(edge_polls):
    rows = {(r.poll_id, r.vector_index): r for r in polls.decode(edge_polls).collect()}
    assert sorted(rows) == [(1, 0), (1, 1), (8, 0), (9, 0), (10, 0), (15, 0)]
    full = rows[(1, 0)]
    assert [full[c] for c in STATE_VECTOR_COLUMNS] == FULL
    assert rows[(8, 0)].icao24 == "abc123" and rows[(8, 0)].position_source == 0  # surplus dropped
    assert rows[(9, 0)].position_source is None and rows[(9, 0)].spi is False  # short vector
    assert all(rows[(10, 0)][c] is None for c in STATE_VECTOR_COLUMNS)  # element not an array
    odd = rows[(15, 0)]
    assert odd.icao24 == "x" and odd.callsign is None
    assert odd.origin_country == "7700"            # number in a text field: its spelling
    assert odd.time_position is None               # "12.5" is not an integer
    assert odd.last_contact == 1                   # 1.9 truncated toward zero
    assert odd.longitude == -1.9
    assert odd.latitude != odd.latitude            # "NaN" text is NaN
    assert odd.baro_altitude is None               # "abc" is not a number
    assert odd.on_ground is True
    assert odd.velocity == 1.0
    assert odd.true_track == 2.0                   # numeric text
    assert odd.vertical_rate == 1.9
    assert odd.sensors == [1, None, 3]
    assert odd.geo_altitude == 1099511627776.0
    assert odd.squawk == "1704067200.5"
    assert odd.spi is False                        # 0 is false
    assert odd.position_source is None             # text that is not an integer


def test_integer_cells_truncate_and_range_check(spark):
    # Made-up vectors with integer fields given as fractions, text and out-of-range values.
    cells = [(1.9, 1), (-1.9, -1), ("2", 2), ("1.9", None), (1099511627776, None)]
    bodies = [json.dumps({"states": [[None] * 16 + [v]]}) for v, _ in cells]
    df = spark.createDataFrame([_poll(i, 200, b) for i, b in enumerate(bodies)], POLL)
    got = {r.poll_id: r.position_source for r in polls.decode(df).collect()}
    assert got == {i: want for i, (_, want) in enumerate(cells)}
    big = spark.createDataFrame([_poll(0, 200, json.dumps({"states": [[None, None, None, 1704067200.5]]}))], POLL)
    assert polls.decode(big).first().time_position == 1704067200


def test_coercion_failures_agree_with_decode(edge_polls):
    fails = {(r.poll_id, r.vector_index, r.field): r.raw for r in polls.coercion_failures(edge_polls).collect()}
    assert ((15, 0, "baro_altitude") in fails) and fails[(15, 0, "baro_altitude")] == '"abc"'
    assert (15, 0, "position_source") in fails and (15, 0, "time_position") in fails
    assert (15, 0, "callsign") not in fails          # JSON null is not a failure
    decoded = {(r.poll_id, r.vector_index): r.asDict() for r in polls.decode(edge_polls).collect()}
    for (pid, vi, field) in fails:
        assert decoded[(pid, vi)][field] is None


def test_ingest_row_count_equals_ok_vectors(spark, sf001):
    triaged = reports.poll_triage_job(spark, sf001)
    expected = triaged.filter(F.col("outcome") == "ok").agg(F.sum("vector_count")).first()[0]
    assert publish.ingest_snapshots_job(spark, sf001).count() == expected


def test_ingest_counts_add_up(spark, odd):
    counts = reports.ingest_counts_job(spark, odd).collect()
    for r in counts:
        assert r.polls == r.ok_polls + r.empty_polls + r.rate_limited_polls + r.error_polls + r.malformed_polls
    assert sum(r.polls for r in counts) == polls.triage(
        spark.read.parquet(f"{odd}/polls.parquet")).count()


def test_declared_schema_check_matches_raw_table(spark, sf001):
    rows = {r.column_name: r for r in reports.declared_schema_check_job(spark, sf001).collect()}
    assert len(rows) == 17 and all(r.matches for r in rows.values())
    assert rows["time_position"].declared_type == "BIGINT" and rows["sensors"].actual_type == "ARRAY<INT>"
    assert rows["icao24"].position == 0 and rows["position_source"].position == 16


def test_ingest_log_records_every_poll(spark, odd):
    from contrail.sources.tables import read_table
    from contrail.workspace import scratch_path
    from contrail.schemas import STATE_VECTOR
    raw_path, log_path = scratch_path(spark, "raw"), scratch_path(spark, "log")
    counts = publish.append_snapshots(spark.read.parquet(f"{odd}/polls.parquet"), raw_path, log_path)
    log = spark.read.parquet(log_path)
    assert log.count() == spark.read.parquet(f"{odd}/polls.parquet").count()
    assert counts["written"] == counts["fetched"] == read_table(spark, raw_path, STATE_VECTOR).count()
    assert log.filter("outcome <> 'ok' AND rows_written <> 0").count() == 0


@pytest.mark.parametrize("folder", ["smoke", "odd"])
def test_decode_round_trips_raw_rows(spark, request, folder):
    from compare import same_multiset
    from contrail.schemas import STATE_VECTOR
    from contrail.sources.tables import read_table
    tables_dir = request.getfixturevalue(folder)
    raw = read_table(spark, f"{tables_dir}/state_vectors.parquet", STATE_VECTOR)
    # JSON has no NaN or infinity, so rows holding them cannot travel in a snapshot.
    finite = None
    for f in STATE_VECTOR.fields:
        if f.dataType.simpleString() == "double":
            ok = F.col(f.name).isNull() | ~(F.isnan(f.name) | (F.abs(f.name) == float("inf")))
            finite = ok if finite is None else finite & ok
    rows = raw.filter(finite)
    vector = F.to_json(F.array(*[F.col(c).cast("variant") for c in STATE_VECTOR_COLUMNS]))
    polls_df = rows.select(
        F.monotonically_increasing_id().alias("poll_id"), F.current_timestamp().alias("requested_at"),
        F.lit(200).alias("status_code"), F.concat(F.lit('{"time": 0, "states": ['), vector, F.lit("]}")).alias("body"))
    decoded = polls.decode(polls_df, with_position=False)
    assert decoded.count() == rows.count() > 0
    assert same_multiset(decoded, rows)


def test_coercion_failures_agree_with_decode_on_landed_polls(spark, odd):
    landed = spark.read.parquet(f"{odd}/polls.parquet")
    fails = polls.coercion_failures(landed)
    assert fails.count() == fails.select("poll_id", "vector_index", "field").distinct().count() > 0
    decoded = polls.decode(landed)
    cells = decoded.select("poll_id", "vector_index", F.explode(F.map_from_arrays(
        F.array(*[F.lit(c) for c in STATE_VECTOR_COLUMNS]),
        F.array(*[F.col(c).isNull() for c in STATE_VECTOR_COLUMNS]))).alias("field", "is_null"))
    joined = fails.join(cells, ["poll_id", "vector_index", "field"], "left")
    assert joined.filter(~F.col("is_null") | F.col("is_null").isNull()).count() == 0


def test_text_around_or_after_the_object_is_malformed(spark):
    # Deliberately damaged bodies, made up for the test.
    good = '{"time": 1, "states": [["abc123"]]}'
    bodies = [good, f" {good} ", good + " <html>", good + good, good + "," + good, "[" + good + "]", good[:-1], "1,2"]
    rows = spark.createDataFrame([_poll(i, 200, b) for i, b in enumerate(bodies)], POLL)
    assert [r.outcome for r in polls.triage(rows).orderBy("poll_id").collect()] == ["ok", "ok"] + ["malformed"] * 6


def test_text_that_only_a_program_reads_as_a_number_is_none(spark):
    cells = ["1d", "1.5F", "0x1p3", "12.5", " 7 ", "NaN", "1e3"]
    body = json.dumps({"time": 1, "states": [[None] * 9 + [cell] for cell in cells]})
    decoded = polls.decode(spark.createDataFrame([_poll(1, 200, body)], POLL)).orderBy("vector_index").collect()
    assert [str(r.velocity) for r in decoded] == ["None", "None", "None", "12.5", "7.0", "nan", "1000.0"]


@pytest.mark.parametrize("folder", ["smoke", "odd"])
def test_snapshot_changes_replay_the_sky(spark, request, folder):
    landed = tables_dir.polls(spark, request.getfixturevalue(folder))
    skies = {r.poll_id: set() for r in polls.triage(landed).where("outcome = 'ok'").collect()}
    for r in polls.decode(landed).select("poll_id", "icao24").collect():
        if r.icao24 and re.fullmatch("[0-9a-fA-F]{6}", r.icao24):
            skies[r.poll_id].add(r.icao24)
    ordered = [(r.requested_at, r.poll_id) for r in landed.select("requested_at", "poll_id").distinct().orderBy("requested_at", "poll_id").collect()
               if r.poll_id in skies]
    expected, now, last = set(), set(), {}
    for at, poll in ordered:
        for change, some in (("appeared", skies[poll] - now), ("vanished", now - skies[poll])):
            for icao24 in some:
                expected.add((poll, at, icao24, change, last.get(icao24)))
                last[icao24] = at
        now = skies[poll]
    found = [tuple(r) for r in polls.snapshot_changes(landed).collect()]
    assert set(found) == expected and len(found) == len(expected) > 0


def test_a_key_named_twice_makes_a_poll_malformed(spark):
    body = '{"time": 1, "states": [], "states": [["abcdef"]]}'
    row = spark.createDataFrame([(1, 200, body)], "poll_id long, status_code int, body string")
    assert polls.triage(row).first().outcome == "malformed"
