"""Jobs that publish tables: gold rebuilds and refreshes, quarantines, raw appends, merges.

Each takes (spark, tables_dir) plus optional output locations. When no
location is given the job writes under a new folder in the session's shared
checkpoint folder. Each returns the table it published, read back from storage
in its declared layout.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from contrail.functions import duckdb_sql as sql
from contrail.functions import time
from contrail.operators import clean as cleaning
from contrail.operators import enrich as enriching
from contrail.operators import summary
from contrail.plans import tables_dir as tables
from contrail.schemas import CLEAN, HOURLY, REPORT_KEY, STATE_VECTOR
from contrail.sources import polls as poll_ops
from contrail.sources.tables import read_table, replace_partitions, write_table
from contrail.workspace import scratch_path

GOLD_PARTITIONS = ["date", "hour"]


def publish_gold(gold: DataFrame, path: str) -> DataFrame:
    """Overwrite the whole gold table at ``path``, one folder per date and hour."""
    write_table(gold, path, mode="overwrite", partition_by=GOLD_PARTITIONS)
    return read_table(gold.sparkSession, path, HOURLY)


def hourly_summary_job(spark: SparkSession, tables_dir: str, gold_path: str | None = None) -> DataFrame:
    """Rebuild the gold table from all of silver and return it as stored."""
    gold_path = gold_path or scratch_path(spark, "gold")
    return publish_gold(summary.hourly_summary(tables.silver(spark, tables_dir)), gold_path)


# Up to this many separate days are looked up one by one; beyond, the whole table is read.
MOST_DAYS = 400


def on_days_of(rows: DataFrame, column: str) -> Column:
    """Condition that ``column`` (epoch seconds) is null or lies on a UTC day that ``rows`` has there.

    Days are written as ranges, which Parquet's statistics can skip by, so a
    stray date adds its own day instead of stretching one range over all.
    """
    day = F.floor(F.col(column) / 86400)
    days = [r[0] for r in rows.select(day).where(day.isNotNull()).distinct().limit(MOST_DAYS + 1).collect()]
    if len(days) > MOST_DAYS:
        return F.lit(True)
    ranges: list[list[int]] = []
    for d in sorted(days):
        if ranges and ranges[-1][1] == d - 1:
            ranges[-1][1] = d
        else:
            ranges.append([d, d])
    wanted = F.col(column).isNull()
    for first, last in ranges:
        wanted |= F.col(column).between(first * 86400, last * 86400 + 86399)
    return wanted


def refresh_gold(silver: DataFrame, new_rows: DataFrame, gold_path: str) -> DataFrame:
    """Recompute only the date-hour partitions that ``new_rows`` touch, from all of ``silver``.

    The touched partitions are found from the new rows alone (one small
    aggregate). Only silver rows of the new rows' days are read, or of no
    valid date, and those of the touched partitions selected by a null-safe
    semi join on (date, hour); the recomputed partitions replace
    the stored ones with a dynamic partition overwrite, leaving every other
    partition untouched.
    """
    candidates = silver.filter(on_days_of(new_rows, "last_contact") | ~time.epoch_in_range("last_contact"))
    dated = candidates.withColumns({"date": time.utc_date("last_contact"), "hour": time.utc_hour("last_contact")})
    touched = (new_rows.select(time.utc_date("last_contact").alias("t_date"),
                               time.utc_hour("last_contact").alias("t_hour")).distinct())
    cond = dated["date"].eqNullSafe(touched["t_date"]) & dated["hour"].eqNullSafe(touched["t_hour"])
    affected = dated.join(touched, cond, "left_semi").drop("date", "hour")
    replace_partitions(summary.hourly_summary(affected), gold_path, GOLD_PARTITIONS)
    return read_table(silver.sparkSession, gold_path, HOURLY)


def gold_refresh_incremental_job(spark: SparkSession, tables_dir: str, cutoff: _dt.datetime | None = None,
                                 gold_path: str | None = None) -> DataFrame:
    """Build gold from silver rows stamped at or before ``cutoff``, then refresh it with the rest.

    Without a cutoff the median ingestion stamp is used (one scalar from an
    approximate percentile), so both the initial build and the refresh have
    work to do.
    """
    silver = tables.silver(spark, tables_dir)
    if cutoff is None:
        cutoff = silver.agg(F.percentile_approx("ingestion_timestamp", 0.5)).first()[0]
    gold_path = gold_path or scratch_path(spark, "gold")
    stamp = F.col("ingestion_timestamp")
    earlier, later = silver.filter(stamp <= F.lit(cutoff)), silver.filter(stamp > F.lit(cutoff))
    publish_gold(summary.hourly_summary(earlier), gold_path)
    return refresh_gold(silver, later, gold_path)


def coercion_failures_job(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Write every uncastable cell of the landed polls to a quarantine table."""
    path = quarantine_path or scratch_path(spark, "cell-quarantine")
    failures = poll_ops.coercion_failures(tables.polls(spark, tables_dir))
    write_table(failures, path, mode="overwrite")
    return spark.read.parquet(path)


def quarantine_rejects_job(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Write every raw row the cleaning rules reject, with its reason, to a quarantine table."""
    path = quarantine_path or scratch_path(spark, "row-quarantine")
    write_table(cleaning.quarantine(tables.raw(spark, tables_dir)), path, mode="overwrite")
    return spark.read.parquet(path)


INGEST_LOG_COLUMNS = ["poll_id", "requested_at", "status_code", "outcome", "vectors_fetched", "rows_written"]


class IngestCountError(RuntimeError):
    """The rows that reached the raw table are not those that the polls held."""


def append_snapshots(polls: DataFrame, raw_path: str, log_path: str | None = None) -> dict:
    """Decode landed polls and append their vectors to the raw table; log every poll.

    Bad polls yield no rows and never stop the job. Bodies are parsed once,
    into a table of decoded rows that still know their poll, on the shared
    checkpoint folder. From there the rows are appended, and counted by poll
    for the log (outcome, vectors fetched, rows written) at ``log_path``.
    Returns this run's totals; if vectors got lost or repeated on the way, an
    ``IngestCountError`` tells how many.
    """
    spark, decoded_path = polls.sparkSession, scratch_path(polls.sparkSession, "decoded")
    of_poll = ["poll_id", "requested_at", "status_code", "outcome", "vector_count"]
    (poll_ops.with_outcome(polls).select(*of_poll, F.posexplode_outer("_states").alias("vector_index", "_v"))
     .select(*of_poll, "vector_index", *poll_ops.typed_fields(F.col("_v"))).write.parquet(decoded_path))
    decoded = spark.read.parquet(decoded_path)
    written = Observation("ingest")
    rows = decoded.where(F.col("vector_index").isNotNull()).select(*STATE_VECTOR.fieldNames())
    write_table(rows.observe(written, F.count(F.lit(1)).alias("rows")), raw_path, mode="append")
    log = (decoded.groupBy(*of_poll).agg(F.count("vector_index").cast("int").alias("rows_written"))
           .withColumnRenamed("vector_count", "vectors_fetched").select(*INGEST_LOG_COLUMNS))
    fetched, logged = log.agg(F.sum("vectors_fetched"), F.sum("rows_written")).first()
    totals = {"written": written.get["rows"], "fetched": fetched or 0}
    if not totals["written"] == totals["fetched"] == (logged or 0):
        raise IngestCountError(f"polls held {fetched} vectors, {logged} were decoded and {totals['written']} written to {raw_path}")
    if log_path:
        write_table(log, log_path, mode="append")
    return totals


def ingest_snapshots_job(spark: SparkSession, tables_dir: str, raw_path: str | None = None,
                         log_path: str | None = None) -> DataFrame:
    """Decode every landed poll into typed vectors, append them to a raw table and return it.

    The per-poll ingest log goes to ``log_path`` (by default a folder beside
    the raw table).
    """
    path = raw_path or scratch_path(spark, "raw")
    append_snapshots(tables.polls(spark, tables_dir), path, log_path or f"{path}-ingest-log")
    return read_table(spark, path, STATE_VECTOR)


def merge_new_keys(raw: DataFrame, silver_path: str, at: _dt.datetime | None = None) -> None:
    """Append to the silver table one cleaned row for each key of ``raw`` it does not hold yet.

    Existing rows are never updated or deleted. The key test is a null-safe
    anti join on the key. Only silver rows on the new rows' days of position
    time can match, so the silver scan is filtered by those days, and Parquet
    skips row groups by their statistics instead of reading every stored key.
    """
    spark = raw.sparkSession
    passing = cleaning.validate(raw.select(*STATE_VECTOR.fieldNames()))
    candidates = cleaning.deduplicate(passing)
    existing = (read_table(spark, silver_path, CLEAN).filter(on_days_of(passing, "time_position"))
                .select(*[F.col(k).alias(f"_s_{k}") for k in REPORT_KEY]))
    cond = None
    for k in REPORT_KEY:
        c = candidates[k].eqNullSafe(existing[f"_s_{k}"])
        cond = c if cond is None else cond & c
    new = cleaning.stamp(candidates.join(existing, cond, "left_anti"), at)
    write_table(new, silver_path, mode="append")


def silver_upsert_merge_job(spark: SparkSession, tables_dir: str, silver_path: str | None = None) -> DataFrame:
    """Merge the raw table into a copy of the silver table, inserting only new keys."""
    path = silver_path or scratch_path(spark, "silver")
    write_table(tables.silver(spark, tables_dir), path, mode="overwrite")
    merge_new_keys(tables.raw(spark, tables_dir), path)
    return read_table(spark, path, CLEAN)


# Table writer behaviours, exercised on silver rows.

def write_append_job(spark: SparkSession, tables_dir: str, cutoff: _dt.datetime | None = None,
                     path: str | None = None) -> DataFrame:
    """Create a table from silver rows stamped up to ``cutoff``, append the rest, read it back."""
    silver = tables.silver(spark, tables_dir)
    if cutoff is None:
        cutoff = silver.agg(F.percentile_approx("ingestion_timestamp", 0.5)).first()[0]
    path = path or scratch_path(spark, "appended")
    stamp = F.col("ingestion_timestamp")
    write_table(silver.filter(stamp <= F.lit(cutoff)), path, mode="overwrite")
    write_table(silver.filter(~(stamp <= F.lit(cutoff))), path)
    return read_table(spark, path, CLEAN)


def write_overwrite_job(spark: SparkSession, tables_dir: str, day: _dt.date = _dt.date(2026, 6, 3),
                        path: str | None = None) -> DataFrame:
    """Write all silver rows, overwrite the table with one UTC day of them, read it back."""
    silver = tables.silver(spark, tables_dir)
    path = path or scratch_path(spark, "overwritten")
    write_table(silver, path, mode="overwrite")
    write_table(silver.filter(time.utc_date("last_contact") == F.lit(day)), path, mode="overwrite")
    return read_table(spark, path, CLEAN)


def write_partitioned_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the gold table partitioned by date and hour and read it back in declared layout."""
    return hourly_summary_job(spark, tables_dir, path or scratch_path(spark, "partitioned"))


def write_merge_schema_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Overwrite a silver table with enriched rows: refused without merging, admitted with it."""
    silver = tables.silver(spark, tables_dir)
    path = path or scratch_path(spark, "merged")
    write_table(silver, path, mode="overwrite")
    enriched = enriching.enrich(silver)
    try:
        write_table(enriched, path, mode="overwrite", merge_schema=False)
    except ValueError:
        pass
    else:
        raise AssertionError("an overwrite adding columns without merging was accepted")
    write_table(enriched, path, mode="overwrite", merge_schema=True)
    return spark.read.parquet(path).select(*enriched.columns)


def schema_drift_guard_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Try to append enriched rows to a silver table with and without merging; both are refused."""
    silver = tables.silver(spark, tables_dir)
    path = path or scratch_path(spark, "guarded")
    write_table(silver, path, mode="overwrite")
    enriched = enriching.enrich(silver)
    for merge in (True, False):
        try:
            write_table(enriched, path, mode="append", merge_schema=merge)
        except ValueError:
            continue
        raise AssertionError("an append with different columns was accepted")
    return read_table(spark, path, CLEAN)



# Reference SQL (DuckDB, over the silver table as view ``clean_vectors``) for the
# tables the writer jobs leave behind.

WRITE_APPEND_SQL = f"SELECT * FROM {sql.SILVER}"
SCHEMA_DRIFT_GUARD_SQL = f"SELECT * FROM {sql.SILVER}"
WRITE_OVERWRITE_SQL = f"SELECT * FROM {sql.SILVER} WHERE {sql.utc_date('last_contact')} = DATE '2026-06-03'"
