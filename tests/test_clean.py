"""Cleaning rules, deduplication, quarantine and their laws."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import contained, same_multiset
from contrail.operators import clean
from contrail.plans import publish, reports, streams
from contrail.schemas import REPORT_KEY, STATE_VECTOR, STATE_VECTOR_COLUMNS

BASE = dict(icao24="abc123", callsign="AB123   ", origin_country="Valdoria", time_position=1704067200,
            last_contact=1704067200, longitude=20.0, latitude=10.0, baro_altitude=1000.0, on_ground=False,
            velocity=200.0, true_track=90.0, vertical_rate=0.0, sensors=None, geo_altitude=1000.0,
            squawk="1000", spi=False, position_source=0)


def _row(**change):
    r = dict(BASE, **change)
    return tuple(r[c] for c in STATE_VECTOR_COLUMNS)


CASES = [
    # (change, kept by the rules)
    (dict(icao24=None), False), (dict(time_position=None), False), (dict(latitude=None), False),
    (dict(longitude=None), False), (dict(latitude=float("nan")), False),
    (dict(last_contact=None, time_position=1), True), (dict(origin_country=None, time_position=2), True),
    (dict(velocity=None, time_position=3), True),
    (dict(latitude=90.0, time_position=4), True), (dict(latitude=-90.0, time_position=5), True),
    (dict(longitude=180.0, time_position=6), True), (dict(longitude=-180.0, time_position=7), True),
    (dict(latitude=90.01), False), (dict(longitude=-180.01), False),
    (dict(baro_altitude=None, time_position=8), True), (dict(baro_altitude=0.0, time_position=9), True),
    (dict(baro_altitude=float("nan"), time_position=10), True), (dict(geo_altitude=-5.0, time_position=11), True),
    (dict(baro_altitude=-0.01), False), (dict(baro_altitude=-0.0, time_position=12), True),
    (dict(icao24=""), False), (dict(icao24="abc12"), False), (dict(icao24="abc1234"), False),
    (dict(icao24="abc12g"), False), (dict(icao24=" abc123"), False), (dict(icao24="abc123\n"), False),
    (dict(icao24="ABC123", time_position=13), True),
]


@pytest.fixture(scope="module")
def edge_raw(spark):
    # Made-up raw rows: one valid report changed in one field per case.
    return spark.createDataFrame([_row(**c) for c, _ in CASES], STATE_VECTOR)


def test_each_rule_keeps_or_drops(edge_raw):
    kept = {(r.icao24, r.time_position) for r in clean.validate(edge_raw).collect()}
    for change, keep in CASES:
        r = dict(BASE, **change)
        assert ((r["icao24"], r["time_position"]) in kept) == keep, change


def test_quarantine_reason_is_first_failing_rule(spark):
    # Made-up rows failing several rules at once.
    rows = [_row(icao24="bad", latitude=95.0), _row(icao24="bad", baro_altitude=-1.0), _row(icao24="bad"),
            _row(latitude=None, baro_altitude=-1.0)]
    got = sorted(r.reject_reason for r in clean.quarantine(spark.createDataFrame(rows, STATE_VECTOR)).collect())
    assert got == ["aircraft_id", "altitude", "coordinates", "required"]


def test_dedup_keeps_valid_copy_and_null_keys_equal(spark):
    # Made-up duplicates: an invalid copy, null contact times and case variants.
    rows = [_row(), _row(latitude=95.0), _row(last_contact=None), _row(last_contact=None),
            _row(icao24="ABC123"), _row(last_contact=1704067201), _row(velocity=100.0, time_position=5),
            _row(velocity=200.0, time_position=5)]
    out = clean.clean(spark.createDataFrame(rows, STATE_VECTOR)).collect()
    keys = sorted((r.icao24, r.time_position, r.last_contact if r.last_contact is not None else -1) for r in out)
    assert keys == sorted([("abc123", 1704067200, 1704067200), ("abc123", 1704067200, -1),
                           ("ABC123", 1704067200, 1704067200), ("abc123", 1704067200, 1704067201),
                           ("abc123", 5, 1704067200)])
    assert all(r.latitude == 10.0 for r in out)
    assert [r.velocity for r in out if r.time_position == 5] == [100.0]
    assert len({r.ingestion_timestamp for r in out}) == 1


def test_batch_survivor_ignores_order_and_partitioning(spark, odd):
    raw = spark.read.parquet(f"{odd}/state_vectors.parquet")
    a = clean.deduplicate(raw)
    b = clean.deduplicate(raw.repartition(7, "velocity").sortWithinPartitions(F.desc("latitude")))
    assert same_multiset(a, b)


def _duck(sql):
    return duckdb.sql(sql).fetchall()


def _passing_keys(tables_dir):
    from contrail.functions import duckdb_sql as s
    return _duck(f"SELECT count(*) FROM (SELECT DISTINCT icao24, time_position, last_contact FROM "
                 f"read_parquet('{tables_dir}/state_vectors.parquet') WHERE {s.REQUIRED} AND {s.COORDINATES} "
                 f"AND {s.ALTITUDE} AND {s.AIRCRAFT_ID})")[0][0]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_clean_batch_keys_and_idempotence(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    out = reports.clean_batch_job(spark, tables_dir)
    assert out.count() == out.select(*REPORT_KEY).distinct().count() == _passing_keys(tables_dir)
    again = clean.clean(out.drop("ingestion_timestamp")).drop("ingestion_timestamp")
    assert same_multiset(again, out.drop("ingestion_timestamp"))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_dedup_reports_counts_distinct_keys(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    raw = spark.read.parquet(f"{tables_dir}/state_vectors.parquet")
    out = reports.dedup_reports_job(spark, tables_dir)
    assert out.count() == raw.select(*REPORT_KEY).distinct().count()
    versions = raw.distinct().groupBy(*REPORT_KEY).agg(F.count(F.lit(1)).alias("v")).filter("v = 1")
    distinct_rows = raw.distinct()
    single = distinct_rows.join(versions, [distinct_rows[k].eqNullSafe(versions[k]) for k in REPORT_KEY],
                                "left_semi")
    out_single = out.join(versions, [out[k].eqNullSafe(versions[k]) for k in REPORT_KEY], "left_semi")
    assert same_multiset(out_single, single)


def test_quarantine_and_passing_rows_rebuild_the_input(spark, odd):
    raw = spark.read.parquet(f"{odd}/state_vectors.parquet")
    rejected = publish.quarantine_rejects_job(spark, odd).drop("reject_reason")
    passing = clean.validate(raw)
    assert same_multiset(raw, rejected.unionByName(passing))


def test_rejection_counts_add_up(spark, odd):
    counts = {r.stage: r.rows for r in reports.rejection_counts_job(spark, odd).collect()}
    removed = sum(counts[s] for s in ["required", "coordinates", "altitude", "aircraft_id", "duplicate"])
    assert counts["input"] == removed + counts["kept"] and counts["kept"] == _passing_keys(odd)


def test_silver_merge_inserts_only_new_keys(spark, sf001):
    silver = spark.read.parquet(f"{sf001}/clean_vectors.parquet")
    merged = publish.silver_upsert_merge_job(spark, sf001)
    assert contained(silver, merged)
    assert merged.count() == merged.select(*REPORT_KEY).distinct().count()
    raw_keys = clean.validate(spark.read.parquet(f"{sf001}/state_vectors.parquet")).select(*REPORT_KEY)
    expected = silver.select(*REPORT_KEY).unionByName(raw_keys).distinct().count()
    assert merged.count() == expected
    stamps = merged.select("ingestion_timestamp").distinct().count()
    assert stamps == silver.select("ingestion_timestamp").distinct().count() + 1


def test_stream_watermark_keeps_every_timely_key(spark, sf001):
    out = streams.stream_dedup_watermark_job(spark, sf001)
    keys = out.select(*REPORT_KEY)
    assert out.count() == keys.distinct().count()
    batch_keys = reports.clean_batch_job(spark, sf001).select(*REPORT_KEY)
    assert contained(keys, batch_keys)
    from contrail.functions import duckdb_sql as s
    timely = _duck(f"""
        WITH r AS (SELECT *, max(time_position) OVER (ORDER BY file_row_number
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
                   FROM read_parquet('{sf001}/state_vectors.parquet', file_row_number = true))
        SELECT DISTINCT icao24, time_position, last_contact FROM r
        WHERE {s.REQUIRED} AND {s.COORDINATES} AND {s.ALTITUDE} AND {s.AIRCRAFT_ID}
          AND (prior IS NULL OR time_position >= prior - 600)""")
    got = {tuple(r) for r in keys.collect()}
    missing = [k for k in timely if tuple(k) not in got]
    assert not missing, missing[:5]


def test_clean_stream_matches_batch_keys(spark, sf001):
    stream_keys = streams.clean_stream_job(spark, sf001).select(*REPORT_KEY)
    batch_keys = reports.clean_batch_job(spark, sf001).select(*REPORT_KEY)
    assert same_multiset(stream_keys, batch_keys)


def test_stamp_can_be_fixed(spark):
    at = dt.datetime(2026, 6, 1, 12, 0, 0)
    df = spark.createDataFrame([_row()], STATE_VECTOR)
    assert clean.clean(df, at=at).first().ingestion_timestamp == at
