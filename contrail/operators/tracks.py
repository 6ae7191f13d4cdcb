"""Per-aircraft sequences: adjacent reports, flights, callsign periods, distances, resampling.

Every operator here needs each report's predecessor in the aircraft's time
order. A window partitioned by aircraft alone would put a hot aircraft (one
transponder can hold a third of all rows) into a single task, so the order is
cut into time buckets instead:

1. a window partitioned by (aircraft, bucket) finds predecessors inside each
   bucket, so the work for one aircraft spreads over as many tasks as it has
   buckets;
2. a per-bucket summary (one row per aircraft and bucket, holding the bucket's
   last report) is windowed per aircraft to give each bucket's first report
   its predecessor from the nearest earlier non-empty bucket;
3. the summary joins back on (aircraft, bucket), the same keys the rows are
   already partitioned by, so the rows themselves are shuffled once.

Per-task work is then bounded by the reports of one aircraft in one bucket of
``BUCKET_SECONDS``, however large its share of all reports is.
Flights need even less: with buckets no wider than the flight gap they
follow from per-bucket aggregates alone, which combine map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import duckdb_sql as sql
from contrail.functions import flight, time

# Time-bucket width for splitting one aircraft's reports across tasks.
BUCKET_SECONDS = 900
# A gap this long (seconds) between reports starts a new flight.
FLIGHT_GAP_SECONDS = 900


def with_bucket(df: DataFrame, seconds: int) -> DataFrame:
    """Add ``_bucket``: position time divided into buckets ``seconds`` wide."""
    return df.withColumn("_bucket", F.floor(F.col("time_position") / seconds))


def _order_cols(tiebreak: list[str]) -> list[Column]:
    return [F.col("time_position").asc(), F.col("last_contact").asc_nulls_first(),
            *[F.col(c).asc_nulls_first() for c in tiebreak]]


def _order_struct(tiebreak: list[str]) -> Column:
    # Struct comparison is field by field with nulls first, matching _order_cols.
    return F.struct(F.col("time_position").alias("t"), F.col("last_contact").alias("c"),
                    *[F.col(c).alias(f"k{i}") for i, c in enumerate(tiebreak)])


def with_previous(df: DataFrame, carry: list[str], tiebreak: list[str] | None = None,
                  id_col: str = "icao24", bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``prev_<c>`` for each carried column (and ``prev_time_position``): the values of
    the report just before this one for the same aircraft, in order of
    time_position, then last_contact (null first), then ``tiebreak``. Null for
    an aircraft's first report.

    Rows with a null time_position have no place in the order and are dropped.
    """
    tiebreak = tiebreak or []
    carried = list(dict.fromkeys(["time_position", *carry]))
    rows = (with_bucket(df.filter(F.col("time_position").isNotNull()), bucket_seconds)
            .withColumn("_ord", _order_struct(tiebreak)))
    inner = Window.partitionBy(id_col, "_bucket").orderBy(*_order_cols(tiebreak))
    rows = rows.withColumn("_rn", F.row_number().over(inner))
    for c in carried:
        rows = rows.withColumn(f"_lag_{c}", F.lag(c).over(inner))

    last = (rows.groupBy(id_col, "_bucket")
            .agg(F.max_by(F.struct(*[F.col(c) for c in carried]), F.col("_ord")).alias("_last")))
    per_aircraft = Window.partitionBy(id_col).orderBy("_bucket")
    boundary = last.select(id_col, "_bucket", F.lag("_last").over(per_aircraft).alias("_before"))

    joined = rows.join(boundary, [id_col, "_bucket"], "left")
    first_in_bucket = F.col("_rn") == 1
    out = joined.withColumns({f"prev_{c}": F.when(first_in_bucket, F.col(f"_before.{c}")).otherwise(F.col(f"_lag_{c}"))
                              for c in carried})
    return out.drop("_before", "_rn", "_ord", *[f"_lag_{c}" for c in carried])


def flight_segments(clean: DataFrame, gap_seconds: int = FLIGHT_GAP_SECONDS) -> DataFrame:
    """One row per flight: start and end position time, reports, top altitude, airborne reports.

    Reports are bucketed by position time in buckets ``gap_seconds`` wide, so
    two reports in one bucket are always less than a gap apart and a flight
    can only start at a bucket's first report. Flights therefore follow from
    per-bucket aggregates alone (first and last time, count, top altitude,
    airborne count), which Spark combines map-side; only those small rows are
    shuffled and windowed per aircraft, never the reports themselves.
    """
    per_bucket = (clean.filter(F.col("time_position").isNotNull())
                  .groupBy("icao24", F.floor(F.col("time_position") / gap_seconds).alias("_bucket"))
                  .agg(F.min("time_position").alias("first_t"), F.max("time_position").alias("last_t"),
                       F.count(F.lit(1)).alias("n"), F.max("baro_altitude").alias("top"),
                       F.count_if(F.col("on_ground") == F.lit(False)).alias("air")))
    by_bucket = Window.partitionBy("icao24").orderBy("_bucket")
    prev_last = F.lag("last_t").over(by_bucket)
    starts = per_bucket.withColumn(
        "_start", F.when(prev_last.isNull() | (F.col("first_t") - prev_last >= gap_seconds), F.col("first_t")))
    so_far = by_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    assigned = starts.withColumn("flight_start", F.max("_start").over(so_far))
    return (assigned.groupBy("icao24", "flight_start")
            .agg(F.max("last_t").alias("flight_end"), F.sum("n").alias("reports"),
                 F.max("top").alias("max_altitude"), F.sum("air").alias("airborne_reports"))
            .select("icao24", "flight_start", "flight_end", F.col("reports").cast("bigint"), "max_altitude",
                    F.col("airborne_reports").cast("bigint")))


def flight_ends(clean: DataFrame, gap_seconds: int = FLIGHT_GAP_SECONDS) -> DataFrame:
    """One row per flight: its first and its last report (``first``, ``last``) and its number of airborne ones.

    Like the flights themselves, these follow from one small row per aircraft
    and bucket; reports are not shuffled.
    """
    report = F.struct("time_position", "last_contact", "on_ground", "latitude", "longitude")
    per_bucket = (with_bucket(clean.filter(F.col("time_position").isNotNull()), gap_seconds).groupBy("icao24", "_bucket")
                  .agg(F.min(report).alias("first"), F.max(report).alias("last"), F.count_if(~F.col("on_ground")).alias("air")))
    by_bucket = Window.partitionBy("icao24").orderBy("_bucket")
    since = F.col("first.time_position") - F.lag("last.time_position").over(by_bucket)
    starts = per_bucket.withColumn("_start", F.when(since.isNull() | (since >= gap_seconds), F.col("first.time_position")))
    so_far = by_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (starts.withColumn("flight_start", F.max("_start").over(so_far)).groupBy("icao24", "flight_start")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("air").alias("airborne_reports")))


def origin_destination_flows(clean: DataFrame) -> DataFrame:
    """Flights, aircraft and median minutes between the one-degree cells where flights took off and landed.

    Only flights seen from ground to ground count; of the others one end is unknown.
    """
    flights = flight_ends(clean).where("first.on_ground AND last.on_ground AND airborne_reports > 0")
    cells = {f"{way}_{axis}": cell(F.col(f"{end}.{name}")) for way, end in (("from", "first"), ("to", "last"))
             for axis, name, cell in (("lat", "latitude", flight.lat_cell), ("lon", "longitude", flight.lon_cell))}
    return flights.groupBy(*(cell.alias(name) for name, cell in cells.items())).agg(
        F.count(F.lit(1)).alias("flights"), F.count_distinct("icao24").alias("aircraft"),
        (F.median(F.col("last.time_position") - F.col("first.time_position")) / 60).alias("median_minutes"))


def callsign_history(clean: DataFrame) -> DataFrame:
    """Periods during which each aircraft flew under one (trimmed) callsign.

    Rows without a usable callsign are left out, so they neither split nor
    join periods. ``is_current`` marks each aircraft's latest period.

    After the one shuffle that finds each report's predecessor, periods are
    cut into pieces inside each (aircraft, bucket) partition without moving
    the rows again; a piece before the bucket's first change continues the
    previous bucket's period. The pieces (a few per bucket) are then
    stitched per aircraft.
    """
    rows = (clean.select("icao24", "time_position", "last_contact",
                         flight.trimmed_callsign().alias("callsign"))
            .filter(F.col("callsign").isNotNull()))
    prev = with_previous(rows, ["callsign"], tiebreak=["callsign"])
    is_start = F.col("prev_time_position").isNull() | (F.col("prev_callsign") != F.col("callsign"))
    start_key = F.when(is_start, F.struct(F.col("time_position").alias("t"), F.col("last_contact").alias("c"),
                                          F.col("callsign").alias("k0")))
    in_bucket = (Window.partitionBy("icao24", "_bucket").orderBy(*_order_cols(["callsign"]))
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = prev.withColumn("_piece", F.max(start_key).over(in_bucket))
    pieces = (local.groupBy("icao24", "_bucket", "_piece")
              .agg(F.min("time_position").alias("t0"), F.max("time_position").alias("t1"),
                   F.count(F.lit(1)).alias("n"), F.first("callsign").alias("callsign")))
    stitched = (Window.partitionBy("icao24").orderBy(F.col("_bucket"), F.col("_piece").asc_nulls_first())
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    pieces = pieces.withColumn("_run", F.last("_piece", ignorenulls=True).over(stitched))
    periods = (pieces.groupBy("icao24", "_run")
               .agg(F.min("t0").alias("valid_from"), F.max("t1").alias("valid_to"),
                    F.sum("n").cast("bigint").alias("reports"), F.first("callsign").alias("callsign")))
    latest = Window.partitionBy("icao24")
    return (periods.withColumn("is_current", F.col("_run") == F.max("_run").over(latest))
            .select("icao24", "callsign", "valid_from", "valid_to", "reports", "is_current"))


def bucket_flight_starts(clean: DataFrame, gap_seconds: int) -> DataFrame:
    """Per (aircraft, bucket no wider than ``gap_seconds``): the start of the flight its reports belong to."""
    per_bucket = (with_bucket(clean.filter(F.col("time_position").isNotNull()), gap_seconds)
                  .groupBy("icao24", "_bucket")
                  .agg(F.min("time_position").alias("first_t"), F.max("time_position").alias("last_t")))
    by_bucket = Window.partitionBy("icao24").orderBy("_bucket")
    prev_last = F.lag("last_t").over(by_bucket)
    start = F.when(prev_last.isNull() | (F.col("first_t") - prev_last >= gap_seconds), F.col("first_t"))
    so_far = by_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (per_bucket.withColumn("_start", start)
            .select("icao24", "_bucket", F.max("_start").over(so_far).alias("flight_start")))


def flight_phase_durations(clean: DataFrame, gap_seconds: int = FLIGHT_GAP_SECONDS) -> DataFrame:
    """Seconds each flight spent climbing, level and descending.

    Every pair of consecutive reports of a flight contributes the time between
    them to the phase of the earlier report, so the three durations add up to
    the flight's span. Reports are shuffled once, by (aircraft, bucket), to
    find predecessors; with buckets as wide as the flight gap every report of
    a bucket belongs to the bucket's flight, which comes from the small
    per-bucket table joined on the same keys.
    """
    rows = clean.select("icao24", "time_position", "last_contact", flight.flight_phase().alias("phase"))
    prev = with_previous(rows, ["phase"], bucket_seconds=gap_seconds)
    flights = bucket_flight_starts(clean, gap_seconds)
    span = F.col("time_position") - F.col("prev_time_position")
    within = F.col("prev_time_position").isNotNull() & (span < gap_seconds)
    timed = prev.join(flights, ["icao24", "_bucket"]).withColumn("_d", F.when(within, span).otherwise(0))

    def spent(phase):
        return F.sum(F.when(F.col("prev_phase") == phase, F.col("_d")).otherwise(0)).cast("bigint")

    return (timed.groupBy("icao24", "flight_start")
            .agg(F.max("time_position").alias("flight_end"), spent("climbing").alias("climbing_s"),
                 spent("level").alias("level_s"), spent("descending").alias("descending_s")))


def track_distance(clean: DataFrame) -> DataFrame:
    """Great-circle distance flown per aircraft and UTC day, along consecutive positions."""
    rows = clean.select("icao24", "time_position", "last_contact", "latitude", "longitude",
                        time.utc_date("time_position").alias("day"))
    prev = with_previous(rows, ["latitude", "longitude", "day"])
    same_day = F.col("prev_day").eqNullSafe(F.col("day")) & F.col("prev_time_position").isNotNull()
    leg = F.when(same_day, flight.haversine_m("prev_latitude", "prev_longitude", "latitude", "longitude"))
    return (prev.groupBy("icao24", "day")
            .agg(F.count(F.lit(1)).alias("reports"),
                 (F.coalesce(F.sum(leg), F.lit(0.0)) / 1000.0).alias("distance_km")))


# Airline callsigns are three letters and a flight number.
OPERATOR = r"^ *([A-Za-z]{3})[0-9]"


def operator_daily_report(clean: DataFrame, gap_seconds: int = FLIGHT_GAP_SECONDS) -> DataFrame:
    """Flights, aircraft, hours and distance flown per airline and UTC day of departure.

    A flight belongs to the airline that the first telling callsign among its
    reports names; flights without one are left out. Reports are shuffled once
    and summed up per aircraft and bucket before flights are put together.
    """
    operator = F.upper(F.nullif(F.regexp_extract("callsign", OPERATOR, 1), F.lit("")))
    rows = clean.select("icao24", "time_position", "last_contact", "latitude", "longitude", operator.alias("operator"))
    prev = with_previous(rows, ["latitude", "longitude"], bucket_seconds=gap_seconds)
    leg = F.when(F.col("time_position") - F.col("prev_time_position") < gap_seconds,
                 flight.haversine_m("prev_latitude", "prev_longitude", "latitude", "longitude"))
    named = F.when(F.col("operator").isNotNull(), F.struct("time_position", "last_contact", "operator"))
    parts = prev.groupBy("icao24", "_bucket").agg(F.sum(leg).alias("metres"), F.min(named).alias("named"), F.max("time_position").alias("until"))
    flights = (parts.join(bucket_flight_starts(clean, gap_seconds), ["icao24", "_bucket"]).groupBy("icao24", "flight_start")
               .agg(F.sum("metres").alias("metres"), F.min("named").alias("named"), F.max("until").alias("until"))
               .where(F.col("named").isNotNull()))
    return flights.groupBy(F.col("named.operator").alias("operator"), time.utc_date("flight_start").alias("day")).agg(
        F.count(F.lit(1)).alias("flights"), F.count_distinct("icao24").alias("aircraft"),
        (F.sum(F.col("until") - F.col("flight_start")) / 3600).alias("hours"),
        (F.coalesce(F.sum("metres"), F.lit(0.0)) / 1000).alias("distance_km"))


def phase_transitions(clean: DataFrame, gap_seconds: int = FLIGHT_GAP_SECONDS) -> DataFrame:
    """How often consecutive reports (less than ``gap_seconds`` apart) switch flight phase."""
    rows = clean.select("icao24", "time_position", "last_contact", flight.flight_phase().alias("phase"))
    prev = with_previous(rows, ["phase"])
    pairs = prev.filter((F.col("time_position") - F.col("prev_time_position") < gap_seconds)
                        & (F.col("prev_phase") != F.col("phase")))
    return (pairs.groupBy(F.col("prev_phase").alias("from_phase"), F.col("phase").alias("to_phase"))
            .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("icao24").alias("aircraft")))


def implied_speed_outliers(clean: DataFrame, max_speed_ms: float = 400.0) -> DataFrame:
    """Consecutive reports whose positions imply a speed above ``max_speed_ms``."""
    rows = clean.select("icao24", "time_position", "last_contact", "latitude", "longitude")
    prev = with_previous(rows, ["latitude", "longitude"])
    dist = flight.haversine_m("prev_latitude", "prev_longitude", "latitude", "longitude")
    pairs = (prev.filter(F.col("prev_time_position").isNotNull()
                         & (F.col("time_position") != F.col("prev_time_position")))
             .withColumn("distance_m", dist)
             .withColumn("implied_speed",
                         F.col("distance_m") / (F.col("time_position") - F.col("prev_time_position"))))
    return (pairs.filter(F.col("implied_speed") > max_speed_ms)
            .select("icao24", F.col("prev_time_position"), "time_position", "distance_m", "implied_speed"))


def _wrap_longitude(lon: Column) -> Column:
    """Longitude folded into [-180, 180)."""
    return F.pmod(lon + 180.0, F.lit(360.0)) - 180.0


def resample_tracks(clean: DataFrame, step_seconds: int = 60, gap_seconds: int = FLIGHT_GAP_SECONDS) -> DataFrame:
    """One position per whole minute of every flight.

    A minute with reports takes the last of them. A minute between two
    consecutive reports of one flight interpolates linearly in time:
    latitude directly, longitude the shorter way round (across +-180 when the
    gap is over 180 degrees), altitude only when both ends are known numbers.
    Because consecutive reports of a flight are less than ``gap_seconds``
    apart, each pair yields a bounded number of minutes.
    """
    rows = clean.select("icao24", "time_position", "last_contact", "latitude", "longitude", "baro_altitude")
    prev = with_previous(rows, ["latitude", "longitude", "baro_altitude"])

    # Minutes strictly between two consecutive reports of the same flight.
    pairs = prev.filter(F.col("prev_time_position").isNotNull()
                        & (F.col("time_position") > F.col("prev_time_position"))
                        & (F.col("time_position") - F.col("prev_time_position") < gap_seconds))
    t0, t1 = F.col("prev_time_position"), F.col("time_position")
    first_minute = t0 - F.pmod(t0, F.lit(step_seconds)) + step_seconds
    grid = F.when(first_minute < t1, F.sequence(first_minute, t1 - 1, F.lit(step_seconds).cast("bigint")))
    minutes = pairs.withColumn("m", F.explode(grid))
    frac = (F.col("m") - t0) / (t1 - t0)
    dlon = F.col("longitude") - F.col("prev_longitude")
    dlon = F.when(dlon > 180.0, dlon - 360.0).when(dlon < -180.0, dlon + 360.0).otherwise(dlon)
    a0, a1 = F.col("prev_baro_altitude"), F.col("baro_altitude")
    alt_known = a0.isNotNull() & a1.isNotNull() & ~F.isnan(a0) & ~F.isnan(a1)
    between = minutes.select(
        "icao24", "m",
        (F.col("prev_latitude") + (F.col("latitude") - F.col("prev_latitude")) * frac).alias("latitude"),
        _wrap_longitude(F.col("prev_longitude") + dlon * frac).alias("longitude"),
        F.when(alt_known, a0 + (a1 - a0) * frac).alias("baro_altitude"),
    )

    # Minutes that have reports: the last report at that second.
    on_minute = (rows.filter(F.pmod(F.col("time_position"), F.lit(step_seconds)) == 0)
                 .groupBy("icao24", F.col("time_position").alias("m"))
                 .agg(F.max_by(F.struct("latitude", "longitude", "baro_altitude"),
                               F.struct(F.col("last_contact"))).alias("r"))
                 .select("icao24", "m", "r.latitude", "r.longitude", "r.baro_altitude"))

    return (between.unionByName(on_minute)
            .select("icao24", time.utc_timestamp("m").alias("minute"), "latitude", "longitude", "baro_altitude"))


# Reference SQL (DuckDB, over the silver table as view ``clean_vectors``): plain
# per-aircraft windows, the direct statement of what the bucketed plan computes.

_ORDER = "PARTITION BY icao24 ORDER BY time_position, last_contact NULLS FIRST"

FLIGHT_SEGMENTS_SQL = f"""
WITH o AS (SELECT *, lag(time_position) OVER ({_ORDER}) AS prev FROM clean_vectors),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR time_position - prev >= 900 THEN 1 ELSE 0 END)
                OVER ({_ORDER} ROWS UNBOUNDED PRECEDING) AS f FROM o)
SELECT icao24, min(time_position) AS flight_start, max(time_position) AS flight_end, count(*) AS reports,
       max(baro_altitude) AS max_altitude, count(*) FILTER (WHERE on_ground = false) AS airborne_reports
FROM s GROUP BY icao24, f
"""

ORIGIN_DESTINATION_FLOWS_SQL = f"""
WITH o AS (SELECT *, lag(time_position) OVER ({_ORDER}) AS prev FROM clean_vectors),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR time_position - prev >= 900 THEN 1 ELSE 0 END)
                OVER ({_ORDER} ROWS UNBOUNDED PRECEDING) AS f,
             {sql.lat_cell()} AS la, {sql.lon_cell()} AS lo FROM o),
e AS (SELECT icao24, list({{'g': on_ground, 'la': la, 'lo': lo}} ORDER BY time_position, last_contact NULLS FIRST) AS rows,
             max(time_position) - min(time_position) AS seconds, count(*) FILTER (WHERE NOT on_ground) AS air FROM s GROUP BY icao24, f)
SELECT rows[1].la AS from_lat, rows[1].lo AS from_lon, rows[-1].la AS to_lat, rows[-1].lo AS to_lon, count(*) AS flights,
       count(DISTINCT icao24) AS aircraft, median(seconds) / 60 AS median_minutes
FROM e WHERE rows[1].g AND rows[-1].g AND air > 0 GROUP BY 1, 2, 3, 4
"""

CALLSIGN_HISTORY_SQL = f"""
WITH r AS (SELECT icao24, time_position, last_contact, trim(callsign) AS cs FROM clean_vectors
           WHERE trim(callsign) <> ''),
o AS (SELECT *, lag(cs) OVER ({_ORDER}, cs) AS prev FROM r),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR prev <> cs THEN 1 ELSE 0 END)
                OVER ({_ORDER}, cs ROWS UNBOUNDED PRECEDING) AS run FROM o),
g AS (SELECT icao24, run, any_value(cs) AS callsign, min(time_position) AS valid_from,
             max(time_position) AS valid_to, count(*) AS reports FROM s GROUP BY icao24, run)
SELECT icao24, callsign, valid_from, valid_to, reports, run = max(run) OVER (PARTITION BY icao24) AS is_current
FROM g
"""

TRACK_DISTANCE_SQL = f"""
WITH o AS (SELECT icao24, {sql.utc_date('time_position')} AS day, latitude, longitude,
                  lag(latitude) OVER ({_ORDER}) AS plat, lag(longitude) OVER ({_ORDER}) AS plon,
                  lag({sql.utc_date('time_position')}) OVER ({_ORDER}) AS pday,
                  row_number() OVER ({_ORDER}) AS rn
           FROM clean_vectors)
SELECT icao24, day, count(*) AS reports,
       coalesce(sum(CASE WHEN rn > 1 AND pday IS NOT DISTINCT FROM day
                         THEN {sql.haversine('plat', 'plon', 'latitude', 'longitude')} END), 0) / 1000.0 AS distance_km
FROM o GROUP BY icao24, day
"""

OPERATOR_DAILY_REPORT_SQL = f"""
WITH o AS (SELECT *, lag(time_position) OVER ({_ORDER}) AS prev, lag(latitude) OVER ({_ORDER}) AS plat,
                  lag(longitude) OVER ({_ORDER}) AS plon,
                  upper(nullif(regexp_extract(trim(callsign, ' '), '^([A-Za-z]{{3}})[0-9]', 1), '')) AS op FROM clean_vectors),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR time_position - prev >= 900 THEN 1 ELSE 0 END)
                OVER ({_ORDER} ROWS UNBOUNDED PRECEDING) AS f FROM o),
e AS (SELECT icao24, min(time_position) AS t0, max(time_position) AS t1,
             first(op ORDER BY time_position, last_contact NULLS FIRST) FILTER (WHERE op IS NOT NULL) AS operator,
             sum(CASE WHEN time_position - prev < 900 THEN {sql.haversine('plat', 'plon', 'latitude', 'longitude')} END) AS m
      FROM s GROUP BY icao24, f)
SELECT operator, {sql.utc_date('t0')} AS day, count(*) AS flights, count(DISTINCT icao24) AS aircraft,
       sum(t1 - t0) / 3600 AS hours, coalesce(sum(m), 0) / 1000 AS distance_km
FROM e WHERE operator IS NOT NULL GROUP BY 1, 2
"""

PHASE_TRANSITIONS_SQL = f"""
WITH o AS (SELECT icao24, time_position, {sql.phase()} AS phase,
                  lag({sql.phase()}) OVER ({_ORDER}) AS prev_phase, lag(time_position) OVER ({_ORDER}) AS prev_t
           FROM clean_vectors)
SELECT prev_phase AS from_phase, phase AS to_phase, count(*) AS transitions, count(DISTINCT icao24) AS aircraft
FROM o WHERE time_position - prev_t < 900 AND prev_phase <> phase GROUP BY 1, 2
"""

IMPLIED_SPEED_OUTLIERS_SQL = f"""
WITH o AS (SELECT icao24, time_position, latitude, longitude,
                  lag(time_position) OVER ({_ORDER}) AS prev_time_position,
                  lag(latitude) OVER ({_ORDER}) AS plat, lag(longitude) OVER ({_ORDER}) AS plon
           FROM clean_vectors),
p AS (SELECT icao24, prev_time_position, time_position,
             {sql.haversine('plat', 'plon', 'latitude', 'longitude')} AS distance_m
      FROM o WHERE prev_time_position IS NOT NULL AND time_position <> prev_time_position)
SELECT *, distance_m / (time_position - prev_time_position) AS implied_speed FROM p
WHERE distance_m / (time_position - prev_time_position) > 400
"""

FLIGHT_PHASE_DURATIONS_SQL = f"""
WITH o AS (SELECT icao24, time_position, last_contact, {sql.phase()} AS phase,
                  lag(time_position) OVER ({_ORDER}) AS prev_t, lag({sql.phase()}) OVER ({_ORDER}) AS prev_phase
           FROM clean_vectors),
s AS (SELECT *, sum(CASE WHEN prev_t IS NULL OR time_position - prev_t >= 900 THEN 1 ELSE 0 END)
                OVER ({_ORDER} ROWS UNBOUNDED PRECEDING) AS f,
             CASE WHEN prev_t IS NOT NULL AND time_position - prev_t < 900 THEN time_position - prev_t ELSE 0 END AS d
      FROM o)
SELECT icao24, min(time_position) AS flight_start, max(time_position) AS flight_end,
       CAST(sum(CASE WHEN prev_phase = 'climbing' THEN d ELSE 0 END) AS BIGINT) AS climbing_s,
       CAST(sum(CASE WHEN prev_phase = 'level' THEN d ELSE 0 END) AS BIGINT) AS level_s,
       CAST(sum(CASE WHEN prev_phase = 'descending' THEN d ELSE 0 END) AS BIGINT) AS descending_s
FROM s GROUP BY icao24, f
"""
