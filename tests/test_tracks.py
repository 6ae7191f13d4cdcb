"""Sequence operators against brute-force Python over whole aircraft histories."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from contrail.operators import spatial, tracks
from contrail.schemas import CLEAN

STAMP = dt.datetime(2026, 6, 8, 0, 0, 0)
R = 6371008.8


def _hav(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin((math.radians(lon2) - math.radians(lon1)) / 2) ** 2)
    return 2 * R * math.asin(math.sqrt(min(1.0, a)))


@pytest.fixture(scope="module")
def tracks_rows():
    # Made-up tracks: one busy aircraft spanning many time buckets with gaps of every size,
    # a few sparse ones, duplicate position times, null contact times and a date-line crossing.
    rnd = random.Random(5)
    rows = []
    t = 1780272000
    for i in range(1500):
        t += rnd.choice([5, 10, 30, 60, 899, 900, 901, 2000, 0])
        lon = ((i * 0.37) % 360) - 180
        rows.append(("hot001", t, t + i % 97 if i % 17 else None, lon, (i % 170) - 85.0,
                     float(rnd.choice([100, 9000, 12000])), rnd.choice(["AB1  ", "  CD2", "", None, "AB1"]),
                     float(rnd.choice([-5, 0, 0.5, 5]))))
    for a in range(6):
        t = 1780272000 + a * 777
        for j in range(40):
            t += rnd.choice([20, 600, 1000])
            rows.append((f"c{a:05d}", t, t + 1, 179.5 if j % 2 else -179.5, 10.0 + j * 0.01, 1000.0 + j,
                         "XY9", float(rnd.choice([-2, 0, 2]))))
    return rows


@pytest.fixture(scope="module")
def silver(spark, tracks_rows):
    full = [(i, cs, "Valdoria", t, c, lon, lat, alt, False, 200.0, 0.0, vr, None, alt, None, False, 0, STAMP)
            for (i, t, c, lon, lat, alt, cs, vr) in tracks_rows]
    return spark.createDataFrame(full, CLEAN)


def _ordered(rows):
    by = defaultdict(list)
    for r in rows:
        by[r[0]].append(r)
    for k in by:
        by[k].sort(key=lambda r: (r[1], -1 if r[2] is None else 0, r[2] or 0))
    return by


def _flights(seq):
    out, cur = [], []
    for r in seq:
        if cur and r[1] - cur[-1][1] >= 900:
            out.append(cur)
            cur = []
        cur.append(r)
    if cur:
        out.append(cur)
    return out


@pytest.mark.parametrize("bucket", [1, 60, 900, 86400])
def test_previous_report_matches_sequential_scan(silver, tracks_rows, bucket):
    rows = silver.select("icao24", "time_position", "last_contact")
    got = {(r.icao24, r.time_position, r.last_contact): r.prev_time_position
           for r in tracks.with_previous(rows, [], bucket_seconds=bucket).collect()}
    for seq in _ordered(tracks_rows).values():
        for prev, cur in zip([None] + seq[:-1], seq):
            assert got[(cur[0], cur[1], cur[2])] == (None if prev is None else prev[1])


def test_flight_segments(silver, tracks_rows):
    got = sorted((r.icao24, r.flight_start, r.flight_end, r.reports) for r in tracks.flight_segments(silver).collect())
    want = sorted((f[0][0], f[0][1], f[-1][1], len(f)) for seq in _ordered(tracks_rows).values() for f in _flights(seq))
    assert got == want


def test_track_distance(silver, tracks_rows):
    want = defaultdict(float)
    counts = defaultdict(int)
    for seq in _ordered(tracks_rows).values():
        for i, r in enumerate(seq):
            day = dt.datetime.fromtimestamp(r[1], dt.timezone.utc).date()
            counts[(r[0], day)] += 1
            if i and dt.datetime.fromtimestamp(seq[i - 1][1], dt.timezone.utc).date() == day:
                want[(r[0], day)] += _hav(seq[i - 1][4], seq[i - 1][3], r[4], r[3]) / 1000.0
    got = {(r.icao24, r.day): (r.reports, r.distance_km) for r in tracks.track_distance(silver).collect()}
    assert set(got) == set(counts)
    for k, (n, km) in got.items():
        assert n == counts[k] and km == pytest.approx(want[k], rel=1e-9, abs=1e-6)


def test_callsign_history(silver, tracks_rows):
    want = []
    for icao, seq in _ordered(tracks_rows).items():
        usable = [r for r in seq if r[6] is not None and r[6].strip()]
        usable.sort(key=lambda r: (r[1], -1 if r[2] is None else 0, r[2] or 0, r[6].strip()))
        runs = []
        for r in usable:
            if runs and runs[-1][-1][6].strip() == r[6].strip():
                runs[-1].append(r)
            else:
                runs.append([r])
        for i, run in enumerate(runs):
            want.append((icao, run[0][6].strip(), run[0][1], run[-1][1], len(run), i == len(runs) - 1))
    got = [(r.icao24, r.callsign, r.valid_from, r.valid_to, r.reports, r.is_current)
           for r in tracks.callsign_history(silver).collect()]
    assert sorted(got) == sorted(want)


def test_resample_tracks(silver, tracks_rows):
    want = {}
    for icao, seq in _ordered(tracks_rows).items():
        for f in _flights(seq):
            last_at = {}
            for r in f:
                last_at[r[1]] = r
            start, end = f[0][1], f[-1][1]
            for m in range(start - start % 60 + (60 if start % 60 else 0), end + 1, 60):
                if m in last_at:
                    r = last_at[m]
                    want[(icao, m)] = (r[4], r[3], r[5])
                    continue
                a = max((r for r in f if r[1] < m), key=lambda r: (r[1], -1 if r[2] is None else 0, r[2] or 0))
                b = next(r for r in f if r[1] > m)
                frac = (m - a[1]) / (b[1] - a[1])
                d = b[3] - a[3]
                d = d - 360 if d > 180 else d + 360 if d < -180 else d
                lon = (a[3] + d * frac + 180) % 360 - 180
                want[(icao, m)] = (a[4] + (b[4] - a[4]) * frac, lon, a[5] + (b[5] - a[5]) * frac)
    got = {(r.icao24, int(r.minute.replace(tzinfo=dt.timezone.utc).timestamp())): (r.latitude, r.longitude,
                                                                                   r.baro_altitude)
           for r in tracks.resample_tracks(silver).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-6), k


def test_phase_transitions_and_outliers(silver, tracks_rows):
    def phase(v):
        return "climbing" if v > 1 else "descending" if v < -1 else "level"

    trans, aircraft, outliers = defaultdict(int), defaultdict(set), set()
    for icao, seq in _ordered(tracks_rows).items():
        for a, b in zip(seq, seq[1:]):
            if b[1] - a[1] < 900 and phase(a[7]) != phase(b[7]):
                trans[(phase(a[7]), phase(b[7]))] += 1
                aircraft[(phase(a[7]), phase(b[7]))].add(icao)
            if b[1] != a[1] and _hav(a[4], a[3], b[4], b[3]) / (b[1] - a[1]) > 400:
                outliers.add((icao, a[1], b[1]))
    got = {(r.from_phase, r.to_phase): (r.transitions, r.aircraft) for r in tracks.phase_transitions(silver).collect()}
    assert got == {k: (v, len(aircraft[k])) for k, v in trans.items()}
    got_out = {(r.icao24, r.prev_time_position, r.time_position) for r in tracks.implied_speed_outliers(silver).collect()}
    assert got_out == outliers


def _components(cells):
    parent = {c: c for c in cells}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    for la, lo in cells:
        for dl in (-1, 0, 1):
            for dn in (-1, 0, 1):
                n = (la + dl, (lo + dn + 180) % 360 - 180)
                if n in parent:
                    parent[find((la, lo))] = find(n)
    groups = defaultdict(list)
    for c in cells:
        groups[find(c)].append(c)
    return {c: (min(g), len(g)) for g in groups.values() for c in g}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_airspace_clusters_match_union_find(spark, request, folder):
    from contrail.plans import tables_dir
    clean = tables_dir.silver(spark, request.getfixturevalue(folder))
    dense = {(r.lat_cell, r.lon_cell) for r in spatial.dense_cells(clean).collect()}
    want = _components(dense)
    got = {(r.lat_cell, r.lon_cell): ((r.cluster_lat, r.cluster_lon), r.cluster_cells)
           for r in spatial.airspace_clusters(clean).collect()}
    assert got == want


def test_airspace_clusters_join_across_the_date_line(spark):
    # Made-up dense cells on both sides of +-180 and a long diagonal chain.
    rows = []
    cells = [(10, 179), (10, -180), (11, -179), (-40, 0)] + [(i, i) for i in range(20, 45)]
    for la, lo in cells:
        rows += [("a", 1, 1, lo + 0.5, la + 0.5)] * 25
    df = spark.createDataFrame(rows, "icao24 string, time_position long, last_contact long, longitude double, "
                                     "latitude double")
    got = {(r.lat_cell, r.lon_cell): ((r.cluster_lat, r.cluster_lon), r.cluster_cells)
           for r in spatial.airspace_clusters(df).collect()}
    assert got == _components(set(cells))


def test_proximity_pairs_match_all_pairs_brute_force(spark):
    # Made-up dense traffic: clusters near the date line, the pole and open ocean, few time buckets.
    rnd = random.Random(11)
    rows = []
    for k in range(900):
        lat0, lon0 = rnd.choice([(10.0, 179.95), (89.9, 20.0), (-30.0, -45.0)])
        rows.append((f"{k % 150:06x}", 1780272000 + rnd.choice([0, 3, 9, 10, 15]),
                     lat0 + rnd.uniform(-0.15, 0.15), ((lon0 + rnd.uniform(-0.15, 0.15) + 180) % 360) - 180,
                     rnd.uniform(9000, 10000)))
    silver = spark.createDataFrame(
        [(i, None, "X", t, t, lon, lat, alt, False, 200.0, 0.0, 0.0, None, alt, None, False, 0, STAMP)
         for (i, t, lat, lon, alt) in rows], CLEAN)
    want = defaultdict(list)
    for x in rows:
        for y in rows:
            if x[0] < y[0] and x[1] - x[1] % 10 == y[1] - y[1] % 10 and abs(x[4] - y[4]) < 300:
                d = _hav(x[2], x[3], y[2], y[3])
                if d < 9260:
                    want[(x[0], y[0], x[1] - x[1] % 10)].append(d)
    got = {(r.icao24_a, r.icao24_b, r.bucket_start): (r.pairs, r.min_distance_m)
           for r in spatial.proximity_pairs(silver).collect()}
    assert set(got) == set(want) and len(want) > 100
    for k, ds in want.items():
        assert got[k][0] == len(ds) and got[k][1] == pytest.approx(min(ds))


def test_flight_phase_durations(silver, tracks_rows):
    def phase(v):
        return "climbing" if v > 1 else "descending" if v < -1 else "level"

    want = {}
    for seq in _ordered(tracks_rows).values():
        for f in _flights(seq):
            spent = {"climbing": 0, "level": 0, "descending": 0}
            for a, b in zip(f, f[1:]):
                spent[phase(a[7])] += b[1] - a[1]
            want[(f[0][0], f[0][1])] = (f[-1][1], spent["climbing"], spent["level"], spent["descending"])
    got = {(r.icao24, r.flight_start): (r.flight_end, r.climbing_s, r.level_s, r.descending_s)
           for r in tracks.flight_phase_durations(silver).collect()}
    assert got == want
    assert all(sum(v[1:]) == v[0] - k[1] for k, v in got.items())


def test_receiver_gaps_match_brute_force(spark):
    from contrail.operators import aircraft
    # Made-up receptions: one busy receiver and a sparse one, with gaps just under, at and over an hour.
    base = 1780272000
    heard = {7: [base + k * 600 for k in range(40)] + [base + 40 * 600 + 3600, base + 40 * 600 + 7201],
             9: [base, base + 3600, base + 3601 + 3601, base + 20000]}
    rows = [(f"{s:06x}", None, "X", t, t, 0.0, 0.0, 1000.0, False, 200.0, 0.0, 0.0, [s, s], 1000.0, None, False, 0,
             STAMP) for s, times in heard.items() for t in times]
    got = sorted((r.sensor, r.silent_from, r.silent_to) for r in
                 aircraft.receiver_gaps(spark.createDataFrame(rows, CLEAN)).collect())
    want = sorted((s, a, b) for s, times in heard.items() for a, b in zip(times, times[1:]) if b - a > 3600)
    assert got == want and len(want) == 4


def test_a_long_winding_band_is_one_cluster(spark):
    # Every other parallel is busy all along, joined to the next at alternating ends: a chain of thousands of cells.
    cells = [(lat, lon) for lat in range(-40, 40, 2) for lon in range(-60, 60)]
    cells += [(lat + 1, -60 if lat % 4 else 59) for lat in range(-40, 38, 2)]
    rows = spark.createDataFrame([(float(a) + 0.5, float(b) + 0.5) for a, b in cells], "latitude double, longitude double")
    found = spatial.airspace_clusters(rows, min_reports=1).select("cluster_lat", "cluster_lon", "cluster_cells").distinct().collect()
    assert [tuple(r) for r in found] == [(-40, -60, len(cells))]
