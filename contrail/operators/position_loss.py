"""Where aircraft stay in contact but lose their position, a sign of jammed satellite navigation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import duckdb_sql as sql
from contrail.functions import flight, time
from contrail.operators.clean import filter_aircraft_id
from contrail.schemas import STATE_VECTOR_COLUMNS

# A lost report is placed where the aircraft was at most this many seconds before.
PLACE_SECONDS = 900


def last_known_places(reports: DataFrame, seconds: int = PLACE_SECONDS) -> DataFrame:
    """``reports`` (icao24, last_contact, latitude, longitude, lost) with the place of every lost one, if known.

    The place is that of the aircraft's latest report that has a position and
    an earlier contact time, at most ``seconds`` older; of several, the
    southernmost, then westernmost. It lies in the same stretch of
    ``seconds`` or in the one before. So each stretch of an aircraft is
    ordered by itself, however many reports the aircraft has, and only the
    last place of each stretch is passed on to the next.
    """
    stretch = F.floor(F.col("last_contact") / seconds)
    # The greatest of these is the latest contact, then the smallest latitude and longitude.
    known = F.when(~F.col("lost"), F.struct(F.col("last_contact").alias("at"), (-F.col("latitude")).alias("south"),
                                            (-F.col("longitude")).alias("west")))
    rows = reports.withColumns({"stretch": stretch, "known": known})
    before = Window.partitionBy("icao24", "stretch").orderBy("last_contact").rangeBetween(Window.unboundedPreceding, -1)
    last = (rows.where(~F.col("lost")).groupBy("icao24", (F.col("stretch") + 1).alias("stretch"))
            .agg(F.max("known").alias("passed_on")))
    placed = (rows.withColumn("inside", F.max("known").over(before)).where("lost")
              .join(last, ["icao24", "stretch"], "left").withColumn("place", F.coalesce("inside", "passed_on"))
              .where(F.col("place").isNotNull() & (F.col("last_contact") - F.col("place.at") <= seconds)))
    return placed.select("icao24", "last_contact", (-F.col("place.south")).alias("latitude"), (-F.col("place.west")).alias("longitude"), "lost")


def position_loss_map(raw: DataFrame) -> DataFrame:
    """Per one-degree cell and UTC hour: reports, those without a usable position, and the aircraft that sent them.

    A lost report counts where its aircraft last had a position; if that is
    unknown, it is left out. Equal raw rows count once.
    """
    usable = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    reports = (filter_aircraft_id(raw).where(F.col("last_contact").isNotNull()).select(*STATE_VECTOR_COLUMNS).distinct()
               .select("icao24", "last_contact", "latitude", "longitude", (~F.coalesce(usable, F.lit(False))).alias("lost")))
    placed = reports.where(~F.col("lost")).union(last_known_places(reports))
    return placed.groupBy(time.utc_date("last_contact").alias("date"), time.utc_hour("last_contact").alias("hour"),
                          flight.lat_cell().alias("lat_cell"), flight.lon_cell().alias("lon_cell")).agg(
        F.count(F.lit(1)).alias("reports"), F.count_if("lost").alias("lost_reports"),
        F.count_distinct(F.when(F.col("lost"), F.col("icao24"))).alias("lost_aircraft"))


# Reference SQL (DuckDB, over the raw table as view ``state_vectors``).

POSITION_LOSS_MAP_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM state_vectors WHERE {sql.AIRCRAFT_ID} AND last_contact IS NOT NULL),
f AS (SELECT *, coalesce({sql.COORDINATES}, false) AS held FROM r),
p AS (SELECT icao24, last_contact, latitude, longitude, 0 AS lost FROM f WHERE held
      UNION ALL
      SELECT l.icao24, l.last_contact, k.latitude, k.longitude, 1
      FROM (SELECT * FROM f WHERE NOT held) l, LATERAL (
          SELECT latitude, longitude FROM f WHERE held AND f.icao24 = l.icao24 AND f.last_contact < l.last_contact
             AND f.last_contact >= l.last_contact - 900 ORDER BY f.last_contact DESC, latitude, longitude LIMIT 1) k)
SELECT {sql.utc_date('last_contact')} AS date, {sql.utc_hour('last_contact')} AS hour, {sql.lat_cell()} AS lat_cell,
       {sql.lon_cell()} AS lon_cell, count(*) AS reports, CAST(sum(lost) AS BIGINT) AS lost_reports,
       count(DISTINCT CASE WHEN lost = 1 THEN icao24 END) AS lost_aircraft
FROM p GROUP BY ALL
"""
