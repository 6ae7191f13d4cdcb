"""Statistical models over silver reports: altitude gap filling, anomaly scores,
traffic forecasts and position hotspots.

Model fitting is expressed as Spark aggregates (sums, variances and
covariances merge map-side), and the per-group fits are joined back; the fit
tables hold one row per group, so adaptive execution broadcasts them when
they are small at run time and shuffles them otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import flight, time
from contrail.operators import tracks


def altitude_gap_fill(clean: DataFrame) -> DataFrame:
    """Predict missing barometric altitudes from geometric altitude, per origin country.

    Ordinary least squares of baro on geo over rows where both are numbers,
    via population covariance and variance (numerically stable merges). The
    prediction is null when the country's fitting rows have fewer than two
    distinct geometric altitudes.
    """
    def known(c):
        return F.col(c).isNotNull() & ~F.isnan(c)

    fit = (clean.filter(known("baro_altitude") & known("geo_altitude"))
           .groupBy("origin_country")
           .agg(F.covar_pop("geo_altitude", "baro_altitude").alias("cov"),
                F.var_pop("geo_altitude").alias("var"),
                F.avg("geo_altitude").alias("mx"), F.avg("baro_altitude").alias("my"),
                (F.min("geo_altitude") < F.max("geo_altitude")).alias("spread")))
    fit = fit.select(F.col("origin_country").alias("fit_country"),
                     F.when(F.col("spread"), F.col("cov") / F.col("var")).alias("b"), "mx", "my")
    fit = fit.withColumn("a", F.col("my") - F.col("b") * F.col("mx"))
    gaps = clean.filter(F.col("baro_altitude").isNull() & known("geo_altitude"))
    joined = gaps.join(fit, gaps["origin_country"].eqNullSafe(fit["fit_country"]), "left")
    return joined.select("icao24", "time_position", "last_contact", "origin_country", "geo_altitude",
                         (F.col("a") + F.col("b") * F.col("geo_altitude")).alias("predicted_baro_altitude"))


# Descending reports are compared by the time their altitude would last, in steps of half a doubling, up to a day.
STEPS_PER_DOUBLING = 2
LONGEST_DESCENT = 86_400


def _descents(clean: DataFrame, gap_seconds: int = tracks.FLIGHT_GAP_SECONDS) -> DataFrame:
    """Airborne descending reports of flights that were seen to land, with the seconds until then.

    ``step`` says how long the altitude would last at the rate at which the
    aircraft sank since its last report; if that shows no sinking, at the
    rate it reports. Where a flight ends is looked up by aircraft and time
    bucket, so a flight with very many reports is no hot key.
    """
    ends = (tracks.flight_ends(clean, gap_seconds).where("last.on_ground")
            .select("icao24", "flight_start", F.col("last.time_position").alias("landed_at")))
    landed = tracks.bucket_flight_starts(clean, gap_seconds).join(ends, ["icao24", "flight_start"]).drop("flight_start")
    number = lambda name: F.when(~F.isnan(name), F.col(name))
    rows = clean.select("icao24", "time_position", "last_contact", "on_ground", "vertical_rate",
                        F.coalesce(number("baro_altitude"), number("geo_altitude")).alias("altitude"))
    rows = (tracks.with_previous(rows, ["altitude"], bucket_seconds=gap_seconds).join(landed, ["icao24", "_bucket"])
            .where(~F.col("on_ground") & (F.col("vertical_rate") < -1)))
    passed = F.col("time_position") - F.col("prev_time_position")
    sunk = F.when((passed > 0) & (passed < gap_seconds), (F.col("prev_altitude") - F.col("altitude")) / F.nullif(passed, F.lit(0)))
    lasts = F.col("altitude") / F.when(sunk > 0, sunk).otherwise(-F.col("vertical_rate"))
    step = F.floor(F.log2(F.greatest(F.least(lasts, F.lit(float(LONGEST_DESCENT))), F.lit(1.0))) * STEPS_PER_DOUBLING)
    return rows.select("icao24", "time_position", "last_contact", "landed_at", F.when(lasts.isNotNull(), step).otherwise(-1).alias("step"),
                       (F.col("landed_at") - F.col("time_position")).alias("seconds_to_landing"))


def landing_time_model(clean: DataFrame, learn_until: dt.datetime = dt.datetime(2026, 6, 6)) -> DataFrame:
    """Seconds until each descending aircraft lands, predicted from flights that had landed before ``learn_until`` (UTC).

    The prediction is the median of earlier descents whose altitude would
    have lasted about as long, or of all where there was none. It needs only
    the report and the one before it.
    """
    reports = _descents(clean)
    learning = F.col("landed_at") < int(learn_until.replace(tzinfo=dt.timezone.utc).timestamp())
    middle = F.percentile_approx("seconds_to_landing", 0.5, 1000)
    known = reports.where(learning)
    of_all = known.agg(middle).first()[0]
    # The steps bound this table to a few dozen rows.
    by_step = known.groupBy("step").agg(middle.alias("of_step"))
    return (reports.where(~learning).join(F.broadcast(by_step), "step", "left")
            .select("icao24", "time_position", "last_contact", "seconds_to_landing",
                    F.coalesce("of_step", F.lit(of_all)).cast("double").alias("predicted_seconds")))


ANOMALY_FEATURES = {"velocity": "z_velocity", "baro_altitude": "z_altitude", "vertical_rate": "z_vertical_rate"}


# Keys that each group's reports are spread over when its statistics are joined back.
SALTS = 32


def anomaly_scores(clean: DataFrame) -> DataFrame:
    """How unusual each report is for its aircraft and flight phase.

    Each feature (velocity, barometric altitude, vertical rate) becomes a
    z-score against the mean and standard deviation of the same aircraft in
    the same phase; ``anomaly_score`` is the root mean square of the available
    z-scores. A group with no spread gives z = 0; a missing or NaN value gives
    no z-score. Group statistics are aggregated first and joined back on
    (aircraft, phase, salt): the reports of every group are spread over
    ``SALTS`` keys and its one row of statistics is copied to each, so the
    reports of a dominant aircraft never meet in one task.
    """
    rows = clean.select("icao24", "time_position", "last_contact",
                        flight.flight_phase().alias("flight_phase"), *ANOMALY_FEATURES)
    usable = {c: F.when(~F.isnan(c), F.col(c)) for c in ANOMALY_FEATURES}
    stats = (rows.withColumns(usable).groupBy("icao24", "flight_phase")
             .agg(*[F.avg(c).alias(f"m_{c}") for c in ANOMALY_FEATURES],
                  *[F.stddev_pop(c).alias(f"s_{c}") for c in ANOMALY_FEATURES]))
    salted = rows.withColumns(usable).withColumn(
        "salt", F.pmod(F.xxhash64("time_position", "last_contact"), F.lit(SALTS)).cast("int"))
    copies = stats.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    joined = salted.join(copies, ["icao24", "flight_phase", "salt"])
    z = {}
    for c, name in ANOMALY_FEATURES.items():
        dev = F.col(c) - F.col(f"m_{c}")
        z[name] = F.when(F.col(f"s_{c}") > 0, dev / F.col(f"s_{c}")).when(F.col(c).isNotNull(), F.lit(0.0))
    scored = joined.withColumns(z)
    zs = [F.col(n) for n in ANOMALY_FEATURES.values()]
    n = sum(F.when(c.isNotNull(), 1).otherwise(0) for c in zs)
    ss = sum(F.coalesce(c * c, F.lit(0.0)) for c in zs)
    return scored.select("icao24", "time_position", "last_contact", "flight_phase", *zs,
                         F.when(n > 0, F.sqrt(ss / n)).alias("anomaly_score"))


def hourly_counts(clean: DataFrame) -> DataFrame:
    """Reports per origin country and UTC hour of contact; hours without reports have no row."""
    hour_s = F.col("last_contact") - F.pmod(F.col("last_contact"), F.lit(3600))
    return (clean.filter(time.epoch_in_range("last_contact"))
            .groupBy("origin_country", hour_s.alias("hour_s")).agg(F.count(F.lit(1)).alias("reports")))


def traffic_forecast(clean: DataFrame, season_days: int = 7, recent_hours: int = 3,
                     seasonal_weight: float = 0.5) -> DataFrame:
    """One-step-ahead hourly report forecasts per origin country.

    For every hour with reports after a country's first, and for the hour
    after its last, the forecast uses only earlier hours: a blend of the mean
    of the same hour of day over the previous ``season_days`` days and the
    mean of the last ``recent_hours`` hours (the recent mean alone while no
    earlier day exists). Hours without reports count as zero: means are sums
    over a range of time divided by its hours since the country's first, so
    no row is made for an empty hour and a single misdated report adds one.
    ``actual`` is the observed count, null for the future hour, so forecasts
    can be scored against held-out hours.
    """
    series = hourly_counts(clean)
    last = series.groupBy("origin_country").agg(F.max("hour_s").alias("hour_s"))
    future = last.select("origin_country", (F.col("hour_s") + 3600).alias("hour_s"),
                         F.lit(None).cast("bigint").alias("reports"))
    by_time = Window.partitionBy("origin_country").orderBy("hour_s")
    same_hour = Window.partitionBy("origin_country", F.pmod(F.col("hour_s"), F.lit(86400))).orderBy("hour_s")
    first = F.min("hour_s").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))

    def mean(window: Window, steps: int, step_seconds: int) -> Column:
        total = F.coalesce(F.sum("reports").over(window.rangeBetween(-steps * step_seconds, -1)), F.lit(0))
        known = F.least(F.floor((F.col("hour_s") - F.col("first")) / step_seconds), F.lit(steps))
        return F.when(known > 0, total / known)

    full = series.unionByName(future).withColumn("first", first)
    recent_mean, seasonal_mean = mean(by_time, recent_hours, 3600), mean(same_hour, season_days, 86400)
    forecast = F.when(seasonal_mean.isNull(), recent_mean).otherwise(
        seasonal_weight * seasonal_mean + (1 - seasonal_weight) * recent_mean)
    return (full.withColumn("forecast", forecast).filter(F.col("forecast").isNotNull())
            .select("origin_country", F.timestamp_seconds("hour_s").alias("hour_start"),
                    F.col("reports").cast("bigint").alias("actual"), "forecast"))


def kmeans_hotspots(clean: DataFrame, k: int = 8, seed: int = 11, max_iter: int = 30) -> DataFrame:
    """Traffic hotspots: k-means centres of report positions, with reports per centre.

    Positions are clustered as points on the unit sphere, so clusters are not
    distorted near the poles or split at +-180 degrees; centres are mapped
    back to latitude and longitude. Uses Spark ML's distributed k-means||.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    la, lo = F.radians("latitude"), F.radians("longitude")
    pts = clean.select((F.cos(la) * F.cos(lo)).alias("x"), (F.cos(la) * F.sin(lo)).alias("y"),
                       F.sin(la).alias("z"))
    feats = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(feats)
    counts = model.transform(feats).groupBy("cluster").agg(F.count(F.lit(1)).alias("reports"))
    centres = model.clusterCenters()
    spark = clean.sparkSession
    centre_rows = spark.createDataFrame(
        [(i, float(c[0]), float(c[1]), float(c[2])) for i, c in enumerate(centres)],
        "cluster INT, x DOUBLE, y DOUBLE, z DOUBLE")
    located = centre_rows.select(
        "cluster",
        F.degrees(F.atan2("z", F.sqrt(F.col("x") * F.col("x") + F.col("y") * F.col("y")))).alias("center_lat"),
        F.degrees(F.atan2("y", "x")).alias("center_lon"))
    return located.join(counts, "cluster", "left").select(
        "cluster", "center_lat", "center_lon", F.coalesce("reports", F.lit(0)).alias("reports"))


# Reference SQL (DuckDB, over the silver table as view ``clean_vectors``).

ALTITUDE_GAP_FILL_SQL = """
WITH f AS (SELECT origin_country, regr_slope(baro_altitude, geo_altitude) AS b,
                  regr_intercept(baro_altitude, geo_altitude) AS a,
                  min(geo_altitude) < max(geo_altitude) AS spread
           FROM clean_vectors
           WHERE baro_altitude IS NOT NULL AND geo_altitude IS NOT NULL
             AND NOT isnan(baro_altitude) AND NOT isnan(geo_altitude)
           GROUP BY origin_country)
SELECT c.icao24, c.time_position, c.last_contact, c.origin_country, c.geo_altitude,
       CASE WHEN f.spread THEN f.a + f.b * c.geo_altitude END AS predicted_baro_altitude
FROM clean_vectors c LEFT JOIN f ON c.origin_country IS NOT DISTINCT FROM f.origin_country
WHERE c.baro_altitude IS NULL AND c.geo_altitude IS NOT NULL AND NOT isnan(c.geo_altitude)
"""
