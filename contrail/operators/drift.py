"""How far each day's readings drift from the day before, to notice changed units or failing sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import duckdb_sql as sql
from contrail.functions import time
from contrail.schemas import STATE_VECTOR
from contrail.workspace import scratch_path

MEASUREMENTS = [f.name for f in STATE_VECTOR.fields if f.dataType.typeName() == "double"]


def largest_gaps(steps: DataFrame) -> DataFrame:
    """(measurement, date, gap): the largest absolute running total of ``step`` in order of ``value``.

    A measurement may have any number of values a day, so they are sorted in
    ranges over all tasks. Each range is summed up by itself and starts from
    the total of the ranges before it.
    """
    path = scratch_path(steps.sparkSession, "value-ranges")
    group = ["measurement", "date"]
    steps.repartitionByRange(*group, "value").withColumn("range", F.spark_partition_id()).write.parquet(path)
    ranged = steps.sparkSession.read.parquet(path)
    before = ranged.groupBy(*group, "range").agg(F.sum("step").alias("total")).selectExpr(
        *group, "range", "sum(total) OVER (PARTITION BY measurement, date ORDER BY range) - total AS before")
    summed = ranged.selectExpr(*group, "range", "sum(step) OVER (PARTITION BY measurement, date, range ORDER BY value) AS so_far")
    return (summed.join(before, [*group, "range"]).groupBy(*group)
            .agg(F.max(F.abs(F.col("before") + F.col("so_far"))).alias("gap")))


def measurement_drift(raw: DataFrame) -> DataFrame:
    """Per UTC day and measurement: reports, the share without a number, and the drift from the day before.

    Drift is the largest difference between the two days' shares of values up
    to any one number: 0 if the days are alike, 1 if they have no range in
    common. It is null if either day has no values.
    """
    dated = raw.select(time.utc_date("last_contact").alias("date"), *MEASUREMENTS).where(F.col("date").isNotNull())
    long = dated.unpivot("date", MEASUREMENTS, "measurement", "value")
    known = F.col("value").isNotNull() & ~F.isnan("value")
    counts = long.groupBy("measurement", "date", F.when(known, F.col("value")).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    days = counts.groupBy("measurement", "date").agg(F.sum("n").alias("reports"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("known"))
    # A value's share counts up for its own day and down for the next.
    share = F.col("n") / F.col("known")
    sides = F.array(F.struct("date", share.alias("step")), F.struct(F.date_add("date", 1).alias("date"), (-share).alias("step")))
    steps = (counts.where(F.col("value").isNotNull()).join(days, ["measurement", "date"]).select("measurement", "value", F.inline(sides))
             .groupBy("measurement", "date", "value").agg(F.sum("step").alias("step")))
    day_before = days.where(F.col("known") > 0).select("measurement", F.date_add("date", 1).alias("date"), F.lit(True).alias("comparable"))
    return (days.join(largest_gaps(steps), ["measurement", "date"], "left").join(day_before, ["measurement", "date"], "left")
            .select("date", "measurement", "reports", (1 - F.coalesce("known", F.lit(0)) / F.col("reports")).alias("missing_share"),
                    F.when(F.col("comparable") & (F.col("known") > 0), F.least("gap", F.lit(1.0))).alias("drift")))


# Reference SQL (DuckDB, over the raw table as view ``state_vectors``).

MEASUREMENT_DRIFT_SQL = f"""
WITH r AS (SELECT {sql.utc_date('last_contact')} AS date, * FROM state_vectors WHERE {sql.in_range('last_contact')}),
u AS (UNPIVOT (SELECT date, {', '.join(f"coalesce({c}, 'nan'::DOUBLE) AS {c}" for c in MEASUREMENTS)} FROM r)
      ON {', '.join(MEASUREMENTS)} INTO NAME measurement VALUE value),
d AS (SELECT date, measurement, count(*) AS reports, count(*) FILTER (WHERE NOT isnan(value)) AS known FROM u GROUP BY 1, 2),
x AS (SELECT date + k AS date, measurement, value, count(*) FILTER (WHERE k = 0) AS a, count(*) FILTER (WHERE k = 1) AS b
      FROM u, (SELECT unnest([0, 1]) AS k) WHERE NOT isnan(value) GROUP BY 1, 2, 3),
f AS (SELECT date, measurement, sum(a) OVER w AS a, sum(b) OVER w AS b FROM x WINDOW w AS (PARTITION BY date, measurement ORDER BY value))
SELECT d.date, d.measurement, d.reports, 1 - d.known / d.reports AS missing_share,
       (SELECT max(abs(a / d.known - b / p.known)) FROM f WHERE f.date = d.date AND f.measurement = d.measurement
           AND d.known > 0 AND p.known > 0) AS drift
FROM d LEFT JOIN d p ON p.date = d.date - 1 AND p.measurement = d.measurement
"""
