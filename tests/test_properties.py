"""Property tests over generated raw rows: cleaning laws hold for any input."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import same_multiset
from contrail.operators import clean
from contrail.schemas import REPORT_KEY, STATE_VECTOR, STATE_VECTOR_COLUMNS

# Made-up raw vectors: valid and invalid ids, boundary and NaN coordinates, null keys.
IDS = st.sampled_from(["abc123", "ABC123", "abc12", "", " abc123", "abc123\n", "zz99zz", None, "0f0f0f"])
COORD = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([-180.0, -90.0, 0.0, 90.0, 180.0, 90.5]),
                  st.floats(min_value=-200, max_value=200, allow_nan=False))
ALT = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([-0.0, 0.0, -0.01, 10000.0]))
TIME = st.one_of(st.none(), st.sampled_from([0, 1780272000, 1780272001]))
ROW = st.tuples(IDS, st.sampled_from(["CS1     ", None]), st.sampled_from(["Valdoria", "valdoria ", None]),
                TIME, TIME, COORD, COORD, ALT, st.sampled_from([True, False, None]),
                st.sampled_from([100.0, 250.0, None]))

HEX6 = re.compile(r"\A[0-9a-fA-F]{6}\Z")


def _full(r):
    icao, cs, country, tp, lc, lon, lat, alt, ground, vel = r
    return (icao, cs, country, tp, lc, lon, lat, alt, ground, vel, 0.0, 1.0, None, alt, "1000", False, 0)


def _passes(r) -> bool:
    icao, tp, lon, lat, alt = r[0], r[3], r[5], r[6], r[7]
    if icao is None or tp is None or lat is None or lon is None or math.isnan(lat) or math.isnan(lon):
        return False
    if not (-90 <= lat <= 90 and -180 <= lon <= 180):
        return False
    if not (alt is None or math.isnan(alt) or alt >= 0):
        return False
    return bool(HEX6.match(icao)) and not icao.endswith("\n")


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, min_size=1, max_size=25))
def test_cleaning_laws(spark, rows):
    raw = spark.createDataFrame([_full(r) for r in rows], STATE_VECTOR)
    passing = [r for r in rows if _passes(r)]
    kept = clean.validate(raw)
    assert kept.count() == len(passing)
    assert same_multiset(clean.validate(kept), kept)
    assert same_multiset(clean.quarantine(raw).drop("reject_reason").unionByName(kept), raw)
    cleaned = clean.clean(raw).drop("ingestion_timestamp")
    keys = {(r[0], r[3], r[4]) for r in passing}
    assert cleaned.count() == len(keys)
    assert {tuple(r[k] for k in REPORT_KEY) for r in cleaned.collect()} == keys
    assert same_multiset(clean.clean(cleaned).drop("ingestion_timestamp"), cleaned.select(*STATE_VECTOR_COLUMNS))
