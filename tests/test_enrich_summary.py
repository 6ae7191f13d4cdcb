"""Derived columns and the hourly summary on hand-computed rows, in any session time zone."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from contrail.operators import enrich, summary
from contrail.schemas import CLEAN

STAMP = dt.datetime(2024, 1, 2, 0, 0, 0)
T = 1704067200  # 2024-01-01 00:00:00 UTC


def _row(country, offset, alt, vel, rate):
    return ("abc123", None, country, T, None if offset is None else T + offset, 0.0, 0.0, alt, False,
            vel, 0.0, rate, None, None, None, False, 0, STAMP)


ROWS = [
    # country, contact offset, altitude, velocity, vertical rate
    ("A", 0, 10000.0, 250.0, 0.0),
    ("A", 10, 10001.0, 260.0, 100.0),
    ("A", 20, 1.0, None, None),
    ("A", 3599, None, 5.0, -3.0),
    ("A", 3600, 500.0, 1.0, 1.0),
    ("A", 3601, 700.0, 0.0, -1.0),
    (None, None, None, None, 2.0),
]


@pytest.fixture()
def silver(spark):
    # Made-up silver reports with answers worked out by hand.
    return spark.createDataFrame([_row(*r) for r in ROWS], CLEAN)


def test_derived_columns(silver):
    got = sorted(enrich.enrich(silver).collect(), key=lambda r: (r.last_contact is None, r.last_contact or 0))
    speeds = [r.horizontal_speed for r in got]
    assert speeds[0] == 250.0 and speeds[1] == 240.0 and speeds[2] is None and speeds[3] == 4.0
    assert speeds[4] == 0.0 and math.isnan(speeds[5]) and speeds[6] is None
    assert [r.flight_phase for r in got] == ["level", "climbing", "level", "descending", "level", "level", "climbing"]
    assert [r.is_high_altitude for r in got] == [False, True, False, None, False, False, None]
    assert [r.is_fast for r in got] == [False, True, None, False, False, False, None]
    assert got[0].timestamp_utc == "2024-01-01 00:00:00" and got[3].timestamp_utc == "2024-01-01 00:59:59"
    assert [r.hour for r in got] == [0, 0, 0, 0, 1, 1, None]
    assert got[6].date is None and got[6].timestamp_utc is None


def _check_summary(rows):
    by_key = {(r.origin_country, r.hour): r for r in rows}
    h0, h1, none = by_key[("A", 0)], by_key[("A", 1)], by_key[(None, None)]
    assert (h0.total_flights, h0.high_altitude_flights, h0.fast_flights) == (4, 1, 1)
    assert h0.avg_horizontal_speed == pytest.approx(164.666667) and h0.avg_velocity == pytest.approx(171.666667)
    assert h0.avg_altitude == pytest.approx(6667.333333) and h0.avg_vertical_rate == pytest.approx(32.333333)
    assert (h0.max_altitude, h0.min_altitude, h0.flight_phases_detected) == (10001.0, 1.0, 3)
    assert (h0.climbing_flights, h0.descending_flights, h0.level_flights) == (1, 1, 2)
    assert h1.total_flights == 2 and math.isnan(h1.avg_horizontal_speed) and h1.avg_velocity == 0.5
    assert (h1.avg_altitude, h1.avg_vertical_rate, h1.max_altitude, h1.min_altitude) == (600.0, 0.0, 700.0, 500.0)
    assert (h1.flight_phases_detected, h1.level_flights) == (1, 2)
    assert none.total_flights == 1 and none.avg_horizontal_speed is None and none.avg_vertical_rate == 2.0
    assert (none.climbing_flights, none.flight_phases_detected, none.high_altitude_flights) == (1, 1, 0)
    assert h0.date == dt.date(2024, 1, 1)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_summary_ignores_session_time_zone(spark, silver, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        _check_summary(summary.hourly_summary(silver).collect())
        text = {r.last_contact: r.timestamp_utc for r in enrich.with_time_fields(silver).collect()}
        assert text[T + 3600] == "2024-01-01 01:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_daylight_saving_edges(spark):
    df = spark.createDataFrame([("x", 1710037800), ("y", 1730613600)], "icao24 string, last_contact long")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        from contrail.functions import time
        got = {r.icao24: r.t for r in df.select("icao24", time.utc_text("last_contact").alias("t")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == {"x": "2024-03-10 02:30:00", "y": "2024-11-03 06:00:00"}


def test_nan_safe_mean_skips_impossible_speeds(silver):
    rows = {(r.origin_country, r.hour): r for r in summary.hourly_summary(silver, nan_as_null=True).collect()}
    assert rows[("A", 1)].avg_horizontal_speed == 0.0


def test_out_of_range_contact_gives_null_date(spark):
    df = spark.createDataFrame([(253402300799,), (253402300800,), (1780272000000,)], "last_contact long")
    from contrail.functions import time
    got = [r.d for r in df.select(time.utc_date("last_contact").alias("d")).collect()]
    assert got == [dt.date(9999, 12, 31), None, None]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_phase_counts_add_up(spark, request, folder):
    from contrail.plans import reports
    for r in reports.raw_to_gold_job(spark, request.getfixturevalue(folder)).collect():
        assert r.climbing_flights + r.descending_flights + r.level_flights == r.total_flights
        assert 1 <= r.flight_phases_detected <= 3
