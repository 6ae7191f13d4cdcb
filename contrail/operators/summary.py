"""Traffic roll-ups over silver reports.

All of these are single ``groupBy`` aggregations (partial aggregation on the
map side, one shuffle of small partial rows), so a hot country or aircraft
never lands whole in one task. Dates and hours are UTC and computed with
integer arithmetic on epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import duckdb_sql as sql
from contrail.functions import flight, time
from contrail.schemas import HOURLY_COLUMNS, HOURLY_KEY


def hourly_summary(clean: DataFrame, nan_as_null: bool = False, climb_rate: float = flight.CLIMB_RATE,
                   high_altitude: float = flight.HIGH_ALTITUDE, fast: float = flight.FAST_VELOCITY) -> DataFrame:
    """The gold table: per origin country, UTC date and hour of contact.

    Counts reports (not aircraft), high and fast reports, the three flight
    phases, and averages horizontal speed, velocity, altitude and vertical
    rate. ``flight_phases_detected`` is the number of non-zero phase counts,
    which equals a distinct count of phases without a second shuffle. With
    ``nan_as_null`` an impossible horizontal speed counts as unknown instead of
    making the group's mean NaN.
    """
    phase = flight.flight_phase(climb_rate=climb_rate)
    rows = clean.select(
        "origin_country",
        time.utc_date("last_contact").alias("date"),
        time.utc_hour("last_contact").alias("hour"),
        "baro_altitude", "velocity", "vertical_rate",
        flight.horizontal_speed(nan_as_null=nan_as_null).alias("hs"),
        phase.alias("phase"),
    )
    agg = rows.groupBy(*HOURLY_KEY).agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.count_if(flight.is_high_altitude(threshold=high_altitude)).alias("high_altitude_flights"),
        F.count_if(flight.is_fast(threshold=fast)).alias("fast_flights"),
        F.avg("hs").alias("avg_horizontal_speed"),
        F.avg("velocity").alias("avg_velocity"),
        F.avg("baro_altitude").alias("avg_altitude"),
        F.avg("vertical_rate").alias("avg_vertical_rate"),
        F.max("baro_altitude").alias("max_altitude"),
        F.min("baro_altitude").alias("min_altitude"),
        F.count_if(F.col("phase") == "climbing").alias("climbing_flights"),
        F.count_if(F.col("phase") == "descending").alias("descending_flights"),
        F.count_if(F.col("phase") == "level").alias("level_flights"),
    )
    detected = sum((F.col(c) > 0).cast("bigint")
                   for c in ["climbing_flights", "descending_flights", "level_flights"])
    return agg.withColumn("flight_phases_detected", detected).select(*HOURLY_COLUMNS)


# Gold refreshes start at whole multiples of this many seconds.
REFRESH_SECONDS = 300


def gold_change_feed(clean: DataFrame, refresh_seconds: int = REFRESH_SECONDS) -> DataFrame:
    """Every gold row that a refresh added or revised, as it stood then.

    A refresh sees the reports ingested up to its instant. Reports are summed
    once per gold row and refresh; a running total over a gold row's refreshes
    then gives each of its versions, so no refresh is computed from the start.
    """
    ingested = F.unix_micros("ingestion_timestamp")
    refresh = F.timestamp_micros(ingested + F.pmod(-ingested, F.lit(refresh_seconds * 1_000_000)))
    phase = flight.flight_phase()
    averaged = {"avg_horizontal_speed": flight.horizontal_speed(), "avg_velocity": F.col("velocity"),
                "avg_altitude": F.col("baro_altitude"), "avg_vertical_rate": F.col("vertical_rate")}
    counted = {"total_flights": F.lit(True), "high_altitude_flights": flight.is_high_altitude(), "fast_flights": flight.is_fast(),
               **{f"{name}_flights": phase == name for name in ("climbing", "descending", "level")}}
    added = clean.groupBy("origin_country", time.utc_date("last_contact").alias("date"), time.utc_hour("last_contact").alias("hour"),
                          refresh.alias("refresh")).agg(
        *(F.count_if(condition).alias(name) for name, condition in counted.items()),
        *(part for name, value in averaged.items() for part in (F.sum(value).alias(f"sum_{name}"), F.count(value).alias(f"n_{name}"))),
        F.max("baro_altitude").alias("max_altitude"), F.min("baro_altitude").alias("min_altitude"))
    versions = Window.partitionBy(*HOURLY_KEY).orderBy("refresh")
    so_far = versions.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    detected = sum((F.sum(f"{name}_flights").over(so_far) > 0).cast("bigint") for name in ("climbing", "descending", "level"))
    return added.select(
        F.col("refresh").alias("refreshed_at"),
        F.when(F.row_number().over(versions) == 1, "insert").otherwise("update").alias("change"), *HOURLY_KEY,
        *(F.sum(name).over(so_far).alias(name) for name in counted),
        *((F.sum(f"sum_{name}").over(so_far) / F.nullif(F.sum(f"n_{name}").over(so_far), F.lit(0))).alias(name) for name in averaged),
        F.max("max_altitude").over(so_far).alias("max_altitude"), F.min("min_altitude").over(so_far).alias("min_altitude"),
        detected.alias("flight_phases_detected")).select("refreshed_at", "change", *HOURLY_COLUMNS)


def country_normalised_summary(clean: DataFrame, names: DataFrame) -> DataFrame:
    """The hourly summary with country spelling variants merged under their normal form.

    ``names`` maps each raw ``origin_country`` to its ``normal_form`` (see
    ``quality.normal_country_names``); a null country stays its own group.
    """
    mapped = (clean.join(names, "origin_country", "left")
              .withColumn("origin_country", F.col("normal_form")).drop("normal_form"))
    return hourly_summary(mapped)


def daily_country_summary(clean: DataFrame) -> DataFrame:
    """Per origin country and UTC date: reports, distinct aircraft, high and fast reports,
    mean velocity and top altitude."""
    return (clean.select("origin_country", time.utc_date("last_contact").alias("date"),
                         "icao24", "baro_altitude", "velocity")
            .groupBy("origin_country", "date")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.count_distinct("icao24").alias("aircraft"),
                 F.count_if(flight.is_high_altitude()).alias("high_altitude_reports"),
                 F.count_if(flight.is_fast()).alias("fast_reports"),
                 F.avg("velocity").alias("avg_velocity"),
                 F.max("baro_altitude").alias("max_altitude")))


def summary_rollup(clean: DataFrame) -> DataFrame:
    """Report counts and mean velocity at country-date-hour, country-date, country and overall.

    ``rollup`` expands each row once per level before the partial aggregate, so
    this is still one shuffle; ``grouping_id`` tells a rolled-up column from a
    real null key.
    """
    rows = clean.select("origin_country", time.utc_date("last_contact").alias("date"),
                        time.utc_hour("last_contact").alias("hour"), "velocity")
    rolled = rows.rollup("origin_country", "date", "hour").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("total_flights"),
        F.avg("velocity").alias("avg_velocity"),
    )
    # grouping_id bits are (country, date, hour); rollup levels give 0, 1, 3, 7.
    level = (F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1)
             .when(F.col("gid") == 3, 2).otherwise(3))
    return rolled.select("origin_country", "date", "hour", level.cast("int").alias("level"),
                         "total_flights", "avg_velocity")


def distinct_aircraft_hourly(clean: DataFrame) -> DataFrame:
    """Distinct aircraft and reports per origin country, UTC date and hour."""
    return (clean.select("origin_country", time.utc_date("last_contact").alias("date"),
                         time.utc_hour("last_contact").alias("hour"), "icao24")
            .groupBy(*HOURLY_KEY)
            .agg(F.count(F.lit(1)).alias("reports"), F.count_distinct("icao24").alias("aircraft")))


def busiest_hours_top_k(clean: DataFrame, k: int = 3) -> DataFrame:
    """For each country, its k UTC hours with the most reports (ties to the earlier hour).

    The window runs over the hourly counts, one row per country-hour, so its
    partitions are bounded by the number of hours, not by the report volume.
    """
    hourly = (clean.select("origin_country", time.utc_date("last_contact").alias("date"),
                           time.utc_hour("last_contact").alias("hour"))
              .filter(F.col("date").isNotNull())
              .groupBy(*HOURLY_KEY).agg(F.count(F.lit(1)).alias("total_flights")))
    w = Window.partitionBy("origin_country").orderBy(F.desc("total_flights"), "date", "hour")
    ranked = hourly.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select("origin_country", F.col("rank").cast("int"),
                                                    "date", "hour", "total_flights")


def position_source_mix(clean: DataFrame) -> DataFrame:
    """Share of reports per position source within each origin country and UTC day."""
    counts = (clean.select("origin_country", time.utc_date("last_contact").alias("date"), "position_source")
              .groupBy("origin_country", "date", "position_source").agg(F.count(F.lit(1)).alias("reports")))
    w = Window.partitionBy("origin_country", "date")
    return counts.withColumn("share", F.col("reports") / F.sum("reports").over(w))


def grid_density(clean: DataFrame) -> DataFrame:
    """Reports and distinct aircraft per one-degree cell and UTC hour."""
    return (clean.select(time.utc_date("last_contact").alias("date"),
                         time.utc_hour("last_contact").alias("hour"),
                         flight.lat_cell().alias("lat_cell"), flight.lon_cell().alias("lon_cell"), "icao24")
            .groupBy("date", "hour", "lat_cell", "lon_cell")
            .agg(F.count(F.lit(1)).alias("reports"), F.count_distinct("icao24").alias("aircraft")))


def altitude_discrepancy(clean: DataFrame, large_diff_m: float = 150.0) -> DataFrame:
    """Geometric minus barometric altitude per origin country and UTC day."""
    both = clean.filter(F.col("baro_altitude").isNotNull() & F.col("geo_altitude").isNotNull()
                        & ~F.isnan("baro_altitude") & ~F.isnan("geo_altitude"))
    diff = F.col("geo_altitude") - F.col("baro_altitude")
    return (both.select("origin_country", time.utc_date("last_contact").alias("date"), diff.alias("diff"))
            .groupBy("origin_country", "date")
            .agg(F.count(F.lit(1)).alias("pairs"), F.avg("diff").alias("mean_diff"),
                 F.max(F.abs("diff")).alias("max_abs_diff"),
                 F.count_if(F.abs("diff") > large_diff_m).alias("large_diffs")))


def stale_positions(clean: DataFrame, stale_after_s: int = 60) -> DataFrame:
    """How often contact arrives without a fresh position, per origin country and day."""
    staleness = F.when(F.col("last_contact") <= time.MAX_EPOCH,
                       F.col("last_contact") - F.col("time_position"))
    return (clean.select("origin_country", time.utc_date("time_position").alias("day"),
                         staleness.alias("s"))
            .groupBy("origin_country", "day")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.count_if(F.col("s") > stale_after_s).alias("stale_reports"),
                 F.max("s").alias("max_staleness")))


def arrival_lateness(clean: DataFrame) -> DataFrame:
    """How late reports reach silver, per UTC ingestion day and lateness band."""
    ingest_s = F.unix_micros("ingestion_timestamp") / 1e6
    known = F.col("last_contact").isNotNull() & (F.col("last_contact") <= time.MAX_EPOCH)
    lateness = F.when(known, ingest_s - F.col("last_contact"))
    band = (F.when(~F.coalesce(known, F.lit(False)), "unknown")
            .when(F.col("L") <= 30, "on_time").when(F.col("L") <= 300, "late_5m")
            .when(F.col("L") <= 3600, "late_1h").otherwise("late_over_1h"))
    ingest_date = F.date_from_unix_date(
        F.floor(F.unix_micros("ingestion_timestamp") / (86400 * 1000000)).cast("int"))
    rows = clean.select(ingest_date.alias("ingest_date"), lateness.alias("L"), "last_contact")
    return (rows.withColumn("band", band).groupBy("ingest_date", "band")
            .agg(F.count(F.lit(1)).alias("reports"), F.max("L").alias("max_lateness_s")))


# Reference SQL (DuckDB, over the silver table as view ``clean_vectors``).

def _hourly_sql(horizontal_speed: str, country: str = "origin_country") -> str:
    return f"""
WITH r AS (
  SELECT {country} AS origin_country, {sql.utc_date('last_contact')} AS date, {sql.utc_hour('last_contact')} AS hour,
         baro_altitude, velocity, vertical_rate, {horizontal_speed} AS hs, {sql.phase()} AS phase
  FROM clean_vectors)
SELECT origin_country, date, hour,
       count(*) AS total_flights,
       count(*) FILTER (WHERE baro_altitude > 10000) AS high_altitude_flights,
       count(*) FILTER (WHERE velocity > 250) AS fast_flights,
       avg(hs) AS avg_horizontal_speed, avg(velocity) AS avg_velocity, avg(baro_altitude) AS avg_altitude,
       avg(vertical_rate) AS avg_vertical_rate, max(baro_altitude) AS max_altitude,
       min(baro_altitude) AS min_altitude, count(DISTINCT phase) AS flight_phases_detected,
       count(*) FILTER (WHERE phase = 'climbing') AS climbing_flights,
       count(*) FILTER (WHERE phase = 'descending') AS descending_flights,
       count(*) FILTER (WHERE phase = 'level') AS level_flights
FROM r GROUP BY origin_country, date, hour
"""


HOURLY_SUMMARY_SQL = _hourly_sql("sqrt(velocity * velocity - vertical_rate * vertical_rate)")

HOURLY_SUMMARY_NAN_SAFE_SQL = _hourly_sql(
    "CASE WHEN velocity * velocity - vertical_rate * vertical_rate >= 0"
    " AND NOT isnan(velocity * velocity - vertical_rate * vertical_rate)"
    " THEN sqrt(velocity * velocity - vertical_rate * vertical_rate) END")

GOLD_CHANGE_FEED_SQL = f"""
WITH r AS (SELECT *, coalesce(origin_country, chr(0)) AS country, coalesce({sql.utc_date('last_contact')}, DATE '0001-01-01') AS d,
                  coalesce({sql.utc_hour('last_contact')}, -1) AS h, {sql.phase()} AS phase,
                  CAST(ceil(epoch_us(ingestion_timestamp) / 300000000::DECIMAL(18)) AS BIGINT) AS refresh
           FROM clean_vectors),
v AS (SELECT DISTINCT country, d, h, refresh FROM r)
SELECT {sql.instant('v.refresh * 300')} AS refreshed_at, CASE WHEN min(r.refresh) = v.refresh THEN 'insert' ELSE 'update' END AS change,
       nullif(country, chr(0)) AS origin_country, nullif(d, DATE '0001-01-01') AS date, nullif(h, -1) AS hour, count(*) AS total_flights,
       count(*) FILTER (WHERE baro_altitude > 10000) AS high_altitude_flights,
       count(*) FILTER (WHERE velocity > 250) AS fast_flights,
       avg(sqrt(velocity * velocity - vertical_rate * vertical_rate)) AS avg_horizontal_speed, avg(velocity) AS avg_velocity, avg(baro_altitude) AS avg_altitude, avg(vertical_rate) AS avg_vertical_rate,
       max(baro_altitude) AS max_altitude, min(baro_altitude) AS min_altitude, count(DISTINCT phase) AS flight_phases_detected,
       count(*) FILTER (WHERE phase = 'climbing') AS climbing_flights,
       count(*) FILTER (WHERE phase = 'descending') AS descending_flights,
       count(*) FILTER (WHERE phase = 'level') AS level_flights
FROM v JOIN r USING (country, d, h) WHERE r.refresh <= v.refresh GROUP BY country, d, h, v.refresh
"""

DAILY_COUNTRY_SUMMARY_SQL = f"""
SELECT origin_country, {sql.utc_date('last_contact')} AS date, count(*) AS reports,
       count(DISTINCT icao24) AS aircraft,
       count(*) FILTER (WHERE baro_altitude > 10000) AS high_altitude_reports,
       count(*) FILTER (WHERE velocity > 250) AS fast_reports,
       avg(velocity) AS avg_velocity, max(baro_altitude) AS max_altitude
FROM clean_vectors GROUP BY 1, 2
"""

SUMMARY_ROLLUP_SQL = f"""
WITH r AS (SELECT origin_country, {sql.utc_date('last_contact')} AS date, {sql.utc_hour('last_contact')} AS hour,
                  velocity FROM clean_vectors)
SELECT origin_country, date, hour,
       CAST(CASE GROUPING(origin_country, date, hour) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END
            AS INTEGER) AS level,
       count(*) AS total_flights, avg(velocity) AS avg_velocity
FROM r GROUP BY ROLLUP (origin_country, date, hour)
"""

DISTINCT_AIRCRAFT_HOURLY_SQL = f"""
SELECT origin_country, {sql.utc_date('last_contact')} AS date, {sql.utc_hour('last_contact')} AS hour,
       count(*) AS reports, count(DISTINCT icao24) AS aircraft
FROM clean_vectors GROUP BY 1, 2, 3
"""

BUSIEST_HOURS_SQL = f"""
WITH h AS (
  SELECT origin_country, {sql.utc_date('last_contact')} AS date, {sql.utc_hour('last_contact')} AS hour,
         count(*) AS total_flights
  FROM clean_vectors WHERE {sql.in_range('last_contact')} GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY origin_country ORDER BY total_flights DESC, date, hour) AS rank
      FROM h)
SELECT origin_country, CAST(rank AS INTEGER) AS rank, date, hour, total_flights FROM r WHERE rank <= 3
"""

POSITION_SOURCE_MIX_SQL = f"""
WITH c AS (SELECT origin_country, {sql.utc_date('last_contact')} AS date, position_source, count(*) AS reports
           FROM clean_vectors GROUP BY 1, 2, 3)
SELECT *, reports / sum(reports) OVER (PARTITION BY origin_country, date) AS share FROM c
"""

GRID_DENSITY_SQL = f"""
SELECT {sql.utc_date('last_contact')} AS date, {sql.utc_hour('last_contact')} AS hour,
       {sql.lat_cell()} AS lat_cell, {sql.lon_cell()} AS lon_cell,
       count(*) AS reports, count(DISTINCT icao24) AS aircraft
FROM clean_vectors GROUP BY 1, 2, 3, 4
"""

ALTITUDE_DISCREPANCY_SQL = f"""
SELECT origin_country, {sql.utc_date('last_contact')} AS date, count(*) AS pairs,
       avg(geo_altitude - baro_altitude) AS mean_diff, max(abs(geo_altitude - baro_altitude)) AS max_abs_diff,
       count(*) FILTER (WHERE abs(geo_altitude - baro_altitude) > 150) AS large_diffs
FROM clean_vectors
WHERE baro_altitude IS NOT NULL AND geo_altitude IS NOT NULL AND NOT isnan(baro_altitude) AND NOT isnan(geo_altitude)
GROUP BY 1, 2
"""

STALE_POSITIONS_SQL = f"""
WITH s AS (SELECT origin_country, {sql.utc_date('time_position')} AS day,
                  CASE WHEN last_contact <= {time.MAX_EPOCH} THEN last_contact - time_position END AS s
           FROM clean_vectors)
SELECT origin_country, day, count(*) AS reports, count(*) FILTER (WHERE s > 60) AS stale_reports,
       max(s) AS max_staleness
FROM s GROUP BY 1, 2
"""

ARRIVAL_LATENESS_SQL = f"""
WITH l AS (
  SELECT DATE '1970-01-01' + CAST(floor(epoch_us(ingestion_timestamp) / 86400000000) AS INTEGER) AS ingest_date,
         CASE WHEN last_contact IS NOT NULL AND last_contact <= {time.MAX_EPOCH}
              THEN epoch_us(ingestion_timestamp) / 1e6 - last_contact END AS L
  FROM clean_vectors)
SELECT ingest_date,
       CASE WHEN L IS NULL THEN 'unknown' WHEN L <= 30 THEN 'on_time' WHEN L <= 300 THEN 'late_5m'
            WHEN L <= 3600 THEN 'late_1h' ELSE 'late_over_1h' END AS band,
       count(*) AS reports, max(L) AS max_lateness_s
FROM l GROUP BY 1, 2
"""

COUNTRY_NORMALISED_SUMMARY_SQL = _hourly_sql("sqrt(velocity * velocity - vertical_rate * vertical_rate)",
                                             country="lower(trim(nfc_normalize(origin_country)))")
