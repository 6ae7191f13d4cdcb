"""Approximate and sampled answers: distinct counts, quantiles, heavy hitters and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import time
from contrail.schemas import HOURLY_KEY


def approx_distinct_aircraft(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct aircraft per origin country and UTC day.

    Sketches merge map-side, so the shuffle carries one small sketch per task
    and group instead of every distinct id.
    """
    return (clean.select("origin_country", time.utc_date("last_contact").alias("date"), "icao24")
            .groupBy("origin_country", "date")
            .agg(F.approx_count_distinct("icao24", rsd).alias("approx_aircraft")))


def altitude_quantiles_hourly(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile barometric altitude per country, date and hour.

    ``percentile_approx`` keeps a mergeable quantile summary per group whose
    rank error is at most n / ``accuracy``.
    """
    known = clean.filter(F.col("baro_altitude").isNotNull() & ~F.isnan("baro_altitude"))
    return (known.select("origin_country", time.utc_date("last_contact").alias("date"),
                         time.utc_hour("last_contact").alias("hour"), "baro_altitude")
            .groupBy(*HOURLY_KEY)
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.percentile_approx("baro_altitude", [0.5, 0.9, 0.99], accuracy).alias("q"))
            .select(*HOURLY_KEY, "reports", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def heavy_hitter_aircraft(raw: DataFrame, k: int = 20) -> DataFrame:
    """The k aircraft ids with the most raw reports.

    Counting is a partial-then-final aggregate (a hot id collapses to one row
    per task before the shuffle) and the top k is a distributed
    take-ordered, so no task or the driver ever holds more than k rows per
    partition. The counts are exact, which meets any approximate bound.
    """
    counts = (raw.filter(F.col("icao24").isNotNull())
              .groupBy("icao24").agg(F.count(F.lit(1)).alias("approx_reports")))
    return counts.orderBy(F.desc("approx_reports"), "icao24").limit(k)


def stratified_sample(clean: DataFrame, fraction: float = 0.01, seed: int = 7,
                      strata: str = "origin_country") -> DataFrame:
    """A ``fraction`` sample of rows, drawn independently within every stratum.

    Each row is kept when a seeded 64-bit hash of its key falls below
    ``fraction``, so every row has the same chance, strata sizes scale with
    the fraction, and the same seed on the same input gives the same sample
    regardless of partitioning. The stratum column takes part in the hash, so
    strata are sampled independently.
    """
    key = [strata, "icao24", "time_position", "last_contact", "ingestion_timestamp"]
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return clean.filter(u < fraction)
