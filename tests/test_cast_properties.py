"""Property test of lenient cell casts: generated JSON cells against a model of the rules."""

from __future__ import annotations

import datetime as dt
import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from contrail.schemas import POLL
from contrail.sources import polls

INT32 = (-(2 ** 31), 2 ** 31 - 1)
INT64 = (-(2 ** 63), 2 ** 63 - 1)

# Made-up JSON cells: integers (some out of range), fractions, numeric and other text, booleans, null.
CELL = st.one_of(
    st.none(), st.booleans(),
    st.integers(min_value=-(2 ** 40), max_value=2 ** 40),
    st.integers(min_value=2 ** 63, max_value=2 ** 70),
    st.decimals(min_value=-10 ** 6, max_value=10 ** 6, places=2, allow_nan=False, allow_infinity=False),
    st.sampled_from(["12.5", "-3", "7", "abc", "", "NaN", "1.9", "0x10"]),
)


def _number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def want_double(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return 1.0 if v else 0.0
    if _number(v):
        return float(v)
    try:
        return float(v) if v not in ("", "0x10") else None
    except ValueError:
        return None


def want_integer(v, bounds):
    if v is None or isinstance(v, bool):
        return "open" if isinstance(v, bool) else None
    if _number(v):
        t = math.trunc(v)
        return t if bounds[0] <= t <= bounds[1] else None
    return int(v) if v.lstrip("-").isdigit() else None


def want_boolean(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if _number(v):
        return v != 0
    return "open"


def want_string(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, str):
        return v
    return "open"


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(CELL, min_size=1, max_size=40))
def test_lenient_casts_follow_the_rules(spark, cells):
    cells = [float(c) if not isinstance(c, (bool, int, str, type(None))) else c for c in cells]
    # One vector per cell: the cell at time_position (BIGINT), longitude (DOUBLE), on_ground (BOOLEAN),
    # squawk (STRING) and position_source (INT).
    bodies = []
    for c in cells:
        vec = [None] * 17
        for pos in (3, 5, 8, 14, 16):
            vec[pos] = c
        bodies.append(json.dumps({"states": [vec]}))
    t0 = dt.datetime(2026, 6, 1)
    df = spark.createDataFrame([(i, t0, 200, b) for i, b in enumerate(bodies)], POLL)
    got = {r.poll_id: r for r in polls.decode(df).collect()}
    assert len(got) == len(cells)
    for i, c in enumerate(cells):
        r = got[i]
        d = want_double(c)
        if d is None:
            assert r.longitude is None, (c, r.longitude)
        elif math.isnan(d):
            assert r.longitude is not None and math.isnan(r.longitude)
        else:
            assert r.longitude == d, (c, r.longitude)
        for field, bounds in (("time_position", INT64), ("position_source", INT32)):
            w = want_integer(c, bounds)
            if w != "open":
                assert r[field] == w, (field, c, r[field])
        w = want_boolean(c)
        if w != "open":
            assert r.on_ground == w, (c, r.on_ground)
        w = want_string(c)
        if w != "open":
            assert r.squawk == w, (c, r.squawk)
