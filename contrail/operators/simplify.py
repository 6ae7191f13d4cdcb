"""Tracks thinned to the points that a map needs, never further off than a stated distance.

A flight may have any number of reports, so it is cut into time buckets. Each
is thinned on its own and keeps its ends. What it passes on is small: its
corners, and the hull of the reports along its first and its last line. A
report inside a hull is never further from a line than the hull's own points,
so the lines of neighbouring buckets can be joined, and needless ends dropped,
in one pass over an aircraft's buckets without their reports.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.flight import EARTH_RADIUS_M
from contrail.operators.tracks import FLIGHT_GAP_SECONDS, with_bucket

TOLERANCE_M = 100.0
# Lines across buckets are held to a little less, since a degree of longitude is not equally long all along them.
ACROSS = 0.95

REPORT = "struct<time_position: long, last_contact: long, latitude: double, longitude: double, baro_altitude: double>"
BUCKET = f"icao24 string, bucket long, kept array<{REPORT}>, hulls array<array<array<double>>>"
KEPT = ("icao24 string, flight_start long, time_position long, last_contact long, latitude double, longitude double, "
        "baro_altitude double")


def turned(degrees):
    """A difference of longitudes, the shorter way round."""
    return (degrees + 180) % 360 - 180


def metres_off(points: np.ndarray, start: np.ndarray, end: np.ndarray) -> float:
    """The largest distance of ``points`` (latitude, longitude) from the line between two of them that is straight in degrees."""
    if not len(points):
        return 0.0
    north, east = end[0] - start[0], turned(end[1] - start[1])
    up, right = points[:, 0] - start[0], turned(points[:, 1] - start[1])
    shrink = np.cos(np.radians(points[:, 0])) ** 2
    length = north * north + east * east * shrink
    share = np.clip((up * north + right * east * shrink) / np.where(length > 0, length, 1), 0, 1)
    near, lat = np.radians(start[0] + share * north), np.radians(points[:, 0])
    half_lat, half_lon = (near - lat) / 2, np.radians(share * east - right) / 2
    chord = np.sin(half_lat) ** 2 + np.cos(lat) * np.cos(near) * np.sin(half_lon) ** 2
    return float(2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(chord, 1))).max())


def corners(points: np.ndarray, tolerance: float = TOLERANCE_M) -> list[int]:
    """Which of a track's points to keep: its ends, and those without which a point between would be too far off."""
    def cut(first: int, last: int) -> list[int]:
        if last - first < 2 or metres_off(points[first + 1:last], points[first], points[last]) <= tolerance:
            return [first]
        # Halving bounds the depth; needless cuts are taken back below.
        middle = (first + last) // 2
        return cut(first, middle) + cut(middle, last)

    kept = [*cut(0, len(points) - 1), len(points) - 1] if len(points) > 1 else [0]
    at = 1
    while at < len(kept) - 1:
        before, after = kept[at - 1], kept[at + 1]
        if metres_off(points[before + 1:after], points[before], points[after]) <= tolerance:
            del kept[at]
        else:
            at += 1
    return kept


def hull(points: np.ndarray) -> np.ndarray:
    """The points around which a tight string would run."""
    if len(points) < 4:
        return points
    flat = np.column_stack([points[:, 0], turned(points[:, 1] - points[0, 1])])
    order, rim = np.lexsort((flat[:, 1], flat[:, 0])), []
    for way in (order, order[::-1]):
        side: list[int] = []
        for i in way:
            while len(side) > 1:
                (a, b), (c, d) = flat[side[-1]] - flat[side[-2]], flat[i] - flat[side[-2]]
                if a * d - b * c > 0:
                    break
                side.pop()
            side.append(i)
        rim += side[:-1]
    return points[rim] if rim else points[:1]


def _places(reports: pa.StructArray) -> np.ndarray:
    return np.column_stack([reports.field(name).to_numpy(zero_copy_only=False) for name in ("latitude", "longitude")])


def _thin_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corners of each bucket's reports, and the hulls of the reports within its first and its last line."""
    for batch in batches:
        reports = batch["reports"].flatten()
        places, edges = _places(reports), np.concatenate([[0], np.cumsum(batch["reports"].value_lengths().to_numpy())])
        chosen, ends, hulls = [], [0], []
        for first, end in zip(edges, edges[1:]):
            kept = [first + i for i in corners(places[first:end])]
            chosen += kept
            ends.append(len(chosen))
            lines = [kept[:2], kept[-2:]] if len(kept) > 1 else []
            hulls.append([hull(places[a + 1:b]).tolist() for a, b in lines])
        yield pa.RecordBatch.from_arrays(
            [batch["icao24"], batch["bucket"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), reports.take(pa.array(chosen, pa.int64()))),
             pa.array(hulls, pa.list_(pa.list_(pa.list_(pa.float64()))))], ["icao24", "bucket", "kept", "hulls"])


def join_lines(buckets: list[tuple[np.ndarray, list[np.ndarray]]], tolerance: float = ACROSS * TOLERANCE_M) -> list[tuple[int, int]]:
    """Which corners of one flight's buckets to keep, as (bucket, corner).

    From the last corner that is sure to stay, a line is drawn on as far as
    all reports passed since then stay near it. ``passed`` is their hull, and
    ``end`` the last bucket's last corner, not yet decided on.
    """
    kept, start, passed, end = [], None, np.empty((0, 2)), None
    for number, (places, hulls) in enumerate(buckets):
        last = len(places) - 1
        name = lambda corner: (number, corner)
        if start is None:
            kept.append(name(0))
            start = places[0]
            if last:
                passed = hulls[0]
        else:
            aim, inside = (1, np.vstack([places[:1], hulls[0]])) if last else (0, np.empty((0, 2)))
            behind = passed if end is None else np.vstack([passed, end[1][None]])
            if metres_off(together := np.vstack([behind, inside]), start, places[aim]) <= tolerance:
                passed = together
            elif end is not None and metres_off(inside, end[1], places[aim]) <= tolerance:
                kept.append(end[0])
                start, passed = end[1], inside
            else:
                if end is not None and metres_off(behind, start, places[0]) > tolerance:
                    kept.append(end[0])
                kept.append(name(0))
                start, passed = places[0], hulls[0] if last else np.empty((0, 2))
        if last > 1:
            kept += map(name, range(1, last))
            start, passed = places[last - 1], hulls[1]
        end = (name(last), places[last]) if name(last) != kept[-1] else None
        passed = hull(passed)
    return kept if end is None else [*kept, end[0]]


def _joined_flights(gap_seconds: int):
    def joined(aircraft: pa.Table) -> pa.Table:
        """The corners kept of all flights of one aircraft, whose buckets are as many as its time in the air is long."""
        aircraft = aircraft.combine_chunks().sort_by("bucket")
        column = aircraft["kept"].chunk(0)
        reports, edges = column.flatten(), np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])
        places, times = _places(reports), reports.field("time_position").to_numpy()
        buckets = [(places[a:b], [np.array(h, float).reshape(-1, 2) for h in hulls])
                   for a, b, hulls in zip(edges, edges[1:], aircraft["hulls"].to_pylist())]
        first, last = times[edges[:-1]], times[edges[1:] - 1]
        starts = np.flatnonzero(np.append(True, first[1:] - last[:-1] >= gap_seconds))
        chosen, since = [], []
        for a, b in zip(starts, [*starts[1:], len(buckets)]):
            some = [edges[a + bucket] + corner for bucket, corner in join_lines(buckets[a:b])]
            chosen += some
            since += [first[a]] * len(some)
        found = reports.take(pa.array(chosen, pa.int64()))
        return pa.table({"icao24": pa.array([aircraft["icao24"][0].as_py()] * len(chosen)), "flight_start": pa.array(since, pa.int64()),
                         **dict(zip((f.name for f in found.type), found.flatten()))})

    return joined


def simplified_tracks(clean: DataFrame, gap_seconds: int = FLIGHT_GAP_SECONDS) -> DataFrame:
    """The reports of every flight that its line on a map needs.

    It keeps each flight's first and last. Every report left out lies within
    ``TOLERANCE_M`` of the line between the kept ones around it, drawn
    straight in degrees, the shorter way round.
    """
    report = F.struct("time_position", "last_contact", "latitude", "longitude", "baro_altitude")
    buckets = (with_bucket(clean.where(F.col("time_position").isNotNull()), gap_seconds)
               .groupBy("icao24", F.col("_bucket").alias("bucket")).agg(F.sort_array(F.collect_list(report)).alias("reports")))
    return buckets.mapInArrow(_thin_buckets, BUCKET).groupBy("icao24").applyInArrow(_joined_flights(gap_seconds), KEPT)
