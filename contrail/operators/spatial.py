"""Spatial operators: close-approach pairs and connected clusters of busy airspace."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions import duckdb_sql as sql
from contrail.functions import flight, time

# Separation thresholds for a close approach.
PAIR_DISTANCE_M = 9260.0      # 5 nautical miles
PAIR_ALTITUDE_M = 300.0
PAIR_BUCKET_SECONDS = 10


def _grid_axes(lat: Column, lon: Column) -> list[Column]:
    """Earth-centred x, y, z in metres of a position on the sphere."""
    r = flight.EARTH_RADIUS_M
    la, lo = F.radians(lat), F.radians(lon)
    return [r * F.cos(la) * F.cos(lo), r * F.cos(la) * F.sin(lo), r * F.sin(la)]


def proximity_pairs(clean: DataFrame, distance_m: float = PAIR_DISTANCE_M, altitude_m: float = PAIR_ALTITUDE_M,
                    bucket_seconds: int = PAIR_BUCKET_SECONDS) -> DataFrame:
    """Pairs of airborne aircraft within ``distance_m`` and ``altitude_m`` in the same time bucket.

    Reports are placed in Earth-centred cubes ``2 * distance_m`` wide. A chord
    is never longer than its arc, so a partner within ``distance_m`` lies in
    the same cube or, on each axis, in the neighbour on the side where the
    report is within ``distance_m`` of the face, and with cubes twice the
    distance there is at most one such side per axis. One side of the join
    is therefore copied into at most 8 cubes and the other stays in its own:
    an equi-join on (bucket, cube) finds every candidate exactly once without
    comparing all reports of a bucket, and exact distance and altitude tests
    filter the candidates. Ids compare by code point, so a pair is reported
    once, with ``icao24_a < icao24_b``.
    """
    size = 2.0 * distance_m
    air = (clean.filter((F.col("on_ground") == F.lit(False)) & F.col("baro_altitude").isNotNull()
                        & ~F.isnan("baro_altitude"))
           .select("icao24", "latitude", "longitude", "baro_altitude",
                   time.floor_to("time_position", bucket_seconds).alias("bucket_start")))
    axes = _grid_axes(F.col("latitude"), F.col("longitude"))
    air = air.withColumns({f"c{i}": F.floor(a / size) for i, a in enumerate(axes)})
    # Direction of the near face on each axis: -1 low side, +1 high side, 0 neither.
    near = [F.when(a - F.col(f"c{i}") * size < distance_m, -1)
            .when(a - F.col(f"c{i}") * size > size - distance_m, 1).otherwise(0) for i, a in enumerate(axes)]
    air = air.withColumns({f"n{i}": d for i, d in enumerate(near)})
    a = air.select(*[F.col(c).alias(f"a_{c}") for c in ["icao24", "latitude", "longitude", "baro_altitude",
                                                         "bucket_start", "c0", "c1", "c2"]])
    copies = F.array_distinct(F.array(*[
        F.array(*[F.col(f"n{i}") * F.lit(step[i]) for i in range(3)])
        for step in itertools.product((0, 1), repeat=3)]))
    b = (air.withColumn("o", F.explode(copies))
         .select(*[F.col(c).alias(f"b_{c}") for c in ["icao24", "latitude", "longitude", "baro_altitude",
                                                      "bucket_start"]],
                 *[(F.col(f"c{i}") + F.col("o")[i]).alias(f"b_c{i}") for i in range(3)]))
    cond = ((a.a_bucket_start == b.b_bucket_start) & (a.a_c0 == b.b_c0) & (a.a_c1 == b.b_c1)
            & (a.a_c2 == b.b_c2) & (a.a_icao24 < b.b_icao24)
            & (F.abs(a.a_baro_altitude - b.b_baro_altitude) < altitude_m))
    dist = flight.haversine_m("a_latitude", "a_longitude", "b_latitude", "b_longitude")
    close = a.join(b, cond).withColumn("d", dist).filter(F.col("d") < distance_m)
    return (close.groupBy(F.col("a_icao24").alias("icao24_a"), F.col("b_icao24").alias("icao24_b"),
                          F.col("a_bucket_start").alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("pairs"), F.min("d").alias("min_distance_m")))


def dense_cells(clean: DataFrame, min_reports: int = 25) -> DataFrame:
    """One-degree cells over the whole table with at least ``min_reports`` reports."""
    return (clean.select(flight.lat_cell().alias("lat_cell"), flight.lon_cell().alias("lon_cell"))
            .groupBy("lat_cell", "lon_cell").agg(F.count(F.lit(1)).alias("reports"))
            .filter(F.col("reports") >= min_reports))


def airspace_clusters(clean: DataFrame, min_reports: int = 25) -> DataFrame:
    """Connected groups of dense one-degree cells, touching by side or corner (across +-180 too).

    Counting reports per cell is the distributed part. The globe has at most
    181 x 361 cells whatever the size of the table, so the dense ones are
    joined into groups on the driver. A cluster is named by its cell of least
    latitude, then longitude.
    """
    cells = {(r.lat_cell, r.lon_cell): r.reports for r in dense_cells(clean, min_reports).collect()}
    kinds = "lat_cell INT, lon_cell INT, reports BIGINT, cluster_lat INT, cluster_lon INT, cluster_cells INT"
    rows, left = [], set(cells)
    for start in sorted(cells):
        if start not in left:
            continue
        left.remove(start)
        group = [start]
        for lat, lon in group:
            beside = {(lat + dl, (lon + dn + 180) % 360 - 180) for dl in (-1, 0, 1) for dn in (-1, 0, 1)} & left
            left -= beside
            group += beside
        rows += [(*cell, cells[cell], *start, len(group)) for cell in group]
    found = clean.sparkSession.createDataFrame(rows, kinds)
    return found.withColumn("cluster_cells", F.col("cluster_cells").cast("bigint"))


# Reference SQL (DuckDB, over the silver table as view ``clean_vectors``): the
# all-pairs statement within each time bucket, which the blocked join must equal.

PROXIMITY_PAIRS_SQL = f"""
WITH a AS (SELECT icao24, latitude, longitude, baro_altitude, time_position - (((time_position % 10) + 10) % 10) AS b
           FROM clean_vectors
           WHERE on_ground = false AND baro_altitude IS NOT NULL AND NOT isnan(baro_altitude)),
p AS (SELECT x.icao24 AS icao24_a, y.icao24 AS icao24_b, x.b AS bucket_start,
             {sql.haversine('x.latitude', 'x.longitude', 'y.latitude', 'y.longitude')} AS d
      FROM a x JOIN a y ON x.b = y.b AND x.icao24 < y.icao24 AND abs(x.baro_altitude - y.baro_altitude) < 300)
SELECT icao24_a, icao24_b, bucket_start, count(*) AS pairs, min(d) AS min_distance_m
FROM p WHERE d < 9260 GROUP BY 1, 2, 3
"""
