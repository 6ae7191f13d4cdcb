"""Thinned tracks keep their promised distance and few needless points."""

from __future__ import annotations

import numpy as np
import pytest

from contrail.operators import simplify
from contrail.plans import tables_dir


def flights_of(silver, kept):
    """(all places, which are kept) per flight of an aircraft, in order."""
    order = lambda r: (r.time_position, r.last_contact is not None, r.last_contact or 0)
    chosen, tracks = {}, {}
    for r in kept.collect():
        chosen.setdefault(r.icao24, {})[order(r)] = r.flight_start
    for r in sorted(silver.select("icao24", "time_position", "last_contact", "latitude", "longitude").collect(), key=lambda r: (r.icao24, order(r))):
        flights = tracks.setdefault(r.icao24, [])
        if not flights or r.time_position - flights[-1][-1].time_position >= 900:
            flights.append([])
        flights[-1].append(r)
    for icao24, flights in tracks.items():
        for rows in flights:
            marks = [chosen[icao24].get(order(r)) for r in rows]
            assert {m for m in marks if m is not None} == {rows[0].time_position}
            yield np.array([(r.latitude, r.longitude) for r in rows]), [i for i, m in enumerate(marks) if m is not None]


def check(silver):
    kept = simplify.simplified_tracks(silver)
    total = 0
    for places, at in flights_of(silver, kept):
        off = lambda a, b: simplify.metres_off(places[a + 1:b], places[a], places[b])
        total += len(at)
        assert at[0] == 0 and at[-1] == len(places) - 1
        assert all(off(a, b) <= 100 for a, b in zip(at, at[1:]))
        needed = sum(off(a, b) > 100 for a, b in zip(at, at[2:]))
        assert 2 * needed >= len(at) - 2
        if (places == places[0]).all():
            assert len(at) <= 2
    assert total == kept.count()
    return total


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_given_tracks(spark, request, folder):
    silver = tables_dir.silver(spark, request.getfixturevalue(folder))
    assert check(silver) < silver.count()


def test_long_made_up_tracks(spark):
    seconds = np.arange(0, 20_000, 10)
    turn = seconds / 300
    tracks = {
        "straight": (seconds / 4000, seconds / 3000), "still": (seconds * 0 + 5.0, seconds * 0.0), "circle": (np.sin(turn) / 50, 10 + np.cos(turn) / 50),
        "date line": (np.sin(turn / 9), (179 + seconds / 5000 + 180) % 360 - 180), "small circle": (np.sin(turn) / 3000, np.cos(turn) / 3000),
        "shaken": (seconds / 4000 + np.sin(seconds * 7.1) / 1500, seconds / 3000), "there and back": (np.abs(seconds - 9000) / 4000, seconds * 0.0),
    }
    rows = [(name, int(t), None, float(a), float(b), None) for name, (lat, lon) in tracks.items() for t, a, b in zip(seconds, lat, lon)]
    silver = spark.createDataFrame(rows, "icao24 string, time_position long, last_contact long, latitude double, longitude double, baro_altitude double")
    check(silver)
    counts = {r.icao24: r["count"] for r in simplify.simplified_tracks(silver).groupBy("icao24").count().collect()}
    assert counts["straight"] == counts["still"] == counts["small circle"] == 2 and counts["there and back"] == 3
    assert simplify.simplified_tracks(silver.limit(0)).count() == 0
