"""Per-aircraft flight sessions kept current without a watermark.

The stream keeps one small row per aircraft and time bucket: first and last
report time and their number. Buckets are no wider than the gap that ends a
session, so all reports of a bucket belong to one session, and a trigger
changes only the buckets that it has reports for. Sessions are put together
from the buckets when the table is read, so a late report needs no merging.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.clean import event_time

BUCKET_KEY = ["icao24", "bucket"]


def session_buckets(silver: DataFrame, gap_seconds: int = 900) -> DataFrame:
    """First and last report time and report count per aircraft and bucket, from a stream or table of silver reports."""
    return (silver.where(F.col("time_position").isNotNull())
            .groupBy("icao24", F.floor(F.col("time_position") / gap_seconds).alias("bucket"))
            .agg(F.min("time_position").alias("first_report"), F.max("time_position").alias("last_report"),
                 F.count(F.lit(1)).alias("reports")))


def current_sessions(buckets: DataFrame, gap_seconds: int = 900) -> DataFrame:
    """The sessions of all aircraft; a time that no TIMESTAMP can hold is null."""
    in_order = Window.partitionBy("icao24").orderBy("bucket")
    since = F.col("first_report") - F.lag("last_report").over(in_order)
    opened = buckets.withColumn("opened", F.when(since.isNull() | (since >= gap_seconds), F.col("first_report")))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sessions = (opened.withColumn("start", F.max("opened").over(so_far)).groupBy("icao24", "start")
                .agg((F.max("last_report") + gap_seconds).alias("end"), F.sum("reports").cast("bigint").alias("reports")))
    instant: dict[str, Column] = {f"session_{name}": event_time(name) for name in ("start", "end")}
    return sessions.select("icao24", *(time.alias(name) for name, time in instant.items()), "reports")
