"""Approximate answers within their bounds; models checked by laws and held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from contrail.functions import time
from contrail.operators import models, sketches
from contrail.plans import reports, tables_dir
from contrail.schemas import CLEAN


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_within_bound(spark, request, folder):
    d = request.getfixturevalue(folder)
    exact = {(r.origin_country, r.date): r.aircraft for r in reports.daily_country_summary_job(spark, d).collect()}
    approx = {(r.origin_country, r.date): r.approx_aircraft
              for r in reports.approx_distinct_aircraft_job(spark, d).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert approx[k] > 0 and abs(approx[k] - n) <= max(1, 0.05 * n)


def test_quantiles_within_rank_bound(spark, sf001):
    silver = tables_dir.silver(spark, sf001)
    known = silver.filter(F.col("baro_altitude").isNotNull() & ~F.isnan("baro_altitude"))
    groups = {}
    for r in known.select("origin_country", time.utc_date("last_contact").alias("d"),
                          time.utc_hour("last_contact").alias("h"), "baro_altitude").collect():
        groups.setdefault((r.origin_country, r.d, r.h), []).append(r.baro_altitude)
    for r in sketches.altitude_quantiles_hourly(silver).collect():
        values = sorted(groups[(r.origin_country, r.date, r.hour)])
        n = len(values)
        assert r.reports == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            assert any(abs(k - target) <= slack for k in ranks), (q, n)


def test_heavy_hitters_within_bound(spark, sf001):
    raw = tables_dir.raw(spark, sf001).filter(F.col("icao24").isNotNull())
    counts = {r.icao24: r["count"] for r in raw.groupBy("icao24").count().collect()}
    n = sum(counts.values())
    c = sorted(counts.values(), reverse=True)[min(19, len(counts) - 1)]
    got = {r.icao24: r.approx_reports for r in reports.heavy_hitter_aircraft_job(spark, sf001).collect()}
    assert len(got) <= 20
    for icao, est in got.items():
        assert abs(est - counts[icao]) <= 0.001 * n and counts[icao] >= c - 0.002 * n
    assert all(icao in got for icao, k in counts.items() if k > c + 0.002 * n)


def test_stratified_sample_bounds_and_determinism(spark, sf001):
    silver = tables_dir.silver(spark, sf001)
    sizes = {r.origin_country: r["count"] for r in silver.groupBy("origin_country").count().collect()}
    sample = sketches.stratified_sample(silver)
    got = {r.origin_country: r["count"] for r in sample.groupBy("origin_country").count().collect()}
    for country, n in sizes.items():
        k = got.get(country, 0)
        assert abs(k - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1, (country, n, k)
    assert sample.count() == sample.distinct().count()
    again = sketches.stratified_sample(silver.repartition(7))
    assert sorted(map(tuple, again.select("icao24", "time_position", "last_contact").collect())) == \
        sorted(map(tuple, sample.select("icao24", "time_position", "last_contact").collect()))


def test_forecast_uses_only_the_past_and_beats_a_flat_guess(spark, sf001):
    silver = tables_dir.silver(spark, sf001)
    fc = models.traffic_forecast(silver)
    rows = fc.collect()
    future = [r for r in rows if r.actual is None]
    countries = silver.filter(time.epoch_in_range("last_contact")).select("origin_country").distinct().count()
    assert len(future) == countries
    cutoff = max(r.hour_start for r in rows if r.actual is not None) - dt.timedelta(hours=24)
    cutoff_s = int(cutoff.replace(tzinfo=dt.timezone.utc).timestamp())
    early = models.traffic_forecast(silver.filter(F.col("last_contact") < cutoff_s + 3600))
    before = {(r.origin_country, r.hour_start): r.forecast for r in early.collect() if r.hour_start <= cutoff}
    full = {(r.origin_country, r.hour_start): r.forecast for r in rows if r.hour_start <= cutoff}
    # An hour without reports has no row of its own once later hours are known.
    assert len(before.keys() - full.keys()) <= countries
    for k in before.keys() & full.keys():
        assert full[k] == pytest.approx(before[k])
    held_out = [r for r in rows if r.actual is not None and r.hour_start > cutoff]
    # The flat guess is each country's mean over all its hours so far, the empty ones included, as in the forecast.
    past = {c: [r for r in rows if r.origin_country == c and r.actual is not None and r.hour_start <= cutoff]
            for c in {r.origin_country for r in held_out}}
    hours = {c: (cutoff - min(r.hour_start for r in p)).total_seconds() / 3600 + 1 if p else 1 for c, p in past.items()}
    mean = {c: sum(r.actual for r in p) / hours[c] for c, p in past.items()}
    err_model = sum(abs(r.forecast - r.actual) for r in held_out)
    err_flat = sum(abs(mean[r.origin_country] - r.actual) for r in held_out)
    assert err_model <= err_flat * 1.05


def test_kmeans_assigns_every_report(spark, sf001):
    silver = tables_dir.silver(spark, sf001)
    rows = models.kmeans_hotspots(silver, k=5).collect()
    assert len(rows) == 5 and sum(r.reports for r in rows) == silver.count()
    assert all(-90 <= r.center_lat <= 90 and -180 <= r.center_lon <= 180 for r in rows)


def test_anomaly_scores_centre_each_group(spark):
    stamp = dt.datetime(2026, 6, 1)
    # Made-up reports: one aircraft, level flight, one speed far from the rest.
    rows = [("a00001", None, "X", t, t, 0.0, 0.0, 1000.0, False, v, 0.0, 0.0, None, None, None, False, 0, stamp)
            for t, v in zip(range(100, 120), [200.0] * 19 + [400.0])]
    scored = models.anomaly_scores(spark.createDataFrame(rows, CLEAN)).collect()
    worst = max(scored, key=lambda r: r.anomaly_score)
    assert worst.time_position == 119 and abs(sum(r.z_velocity for r in scored)) < 1e-9
    assert all(r.z_altitude == 0.0 for r in scored)


def test_one_misdated_report_adds_few_forecasts(spark, sf001):
    silver = tables_dir.silver(spark, sf001)
    year_2500 = silver.limit(1).withColumn("last_contact", F.lit(16_725_225_600).cast("bigint"))
    assert models.traffic_forecast(silver.unionByName(year_2500)).count() <= models.traffic_forecast(silver).count() + 2


def test_hot_groups_are_spread_when_scored(spark, sf001):
    plan = models.anomaly_scores(tables_dir.silver(spark, sf001))._jdf.queryExecution().toString()
    assert "salt" in plan.split("Join Inner")[1].splitlines()[0]


def test_landing_times_are_learned_from_earlier_flights(spark, sf001):
    silver = tables_dir.silver(spark, sf001)
    rows = reports.landing_time_model_job(spark, sf001).collect()
    known = models._descents(silver).where("landed_at < 1780704000").approxQuantile("seconds_to_landing", [0.5], 0)[0]
    error = sum(abs(r.predicted_seconds - r.seconds_to_landing) for r in rows)
    assert len(rows) >= 100 and error <= 0.8 * sum(abs(known - r.seconds_to_landing) for r in rows)
    assert all(r.predicted_seconds >= 0 for r in rows)
    nothing_known = models.landing_time_model(silver, dt.datetime(2020, 1, 1)).agg(F.count("*"), F.count("predicted_seconds")).first()
    assert nothing_known[0] > len(rows) and nothing_known[1] == 0
