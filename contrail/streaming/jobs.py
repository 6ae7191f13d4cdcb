"""Streaming jobs: ingest landed polls, clean raw vectors, and keep windowed views of silver.

Each job builds its query from the batch operators (they work on streams
unchanged) and starts it. Pass ``available_now=True`` for a bounded run that
processes everything present and stops; otherwise the query keeps running on
its trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.functions import duckdb_sql as sql
from contrail.functions import flight, time
from contrail.operators import aircraft
from contrail.operators import clean as cleaning
from contrail.schemas import CLEAN, POLL, STATE_VECTOR
from contrail.sources import daily
from contrail.sources import polls as poll_ops
from contrail.streaming import runner, sessions


# Keys of the tables that streams upsert.
WINDOW_KEY, AIRCRAFT_KEY = ["origin_country", "window_start"], ["icao24"]


def ingest_stream(spark: SparkSession, polls_folder: str, raw_path: str, checkpoint: str,
                  file_glob: str | None = None, max_files: int | None = None, trigger: str | None = None,
                  available_now: bool = False) -> StreamingQuery:
    """Landed polls to the raw table: decode each new poll once and append its vectors.

    Polls without usable vectors add no rows and never stop the stream; the
    checkpoint records which poll files were decoded, so a restart neither
    skips nor repeats a poll.
    """
    polls = runner.stream_table(spark, polls_folder, POLL, file_glob, max_files=max_files)
    rows = poll_ops.decode(polls, with_position=False)
    return runner.append_to_files(rows, raw_path, checkpoint, trigger, available_now, name=None)


def ingest_log_stream(spark: SparkSession, polls_folder: str, log_path: str, checkpoint: str,
                      file_glob: str | None = None, max_files: int | None = None, trigger: str | None = None,
                      available_now: bool = False) -> StreamingQuery:
    """Landed polls to a per-poll ingest log: outcome, vectors fetched and rows written.

    Runs beside ``ingest_stream`` as its own query with its own checkpoint,
    so it parses each body a second time; start it where the per-poll record
    is worth that cost. Rows written equal vectors fetched for ok polls,
    because decoding keeps every element.
    """
    polls = runner.stream_table(spark, polls_folder, POLL, file_glob, max_files=max_files)
    log = poll_ops.with_outcome(polls).select(
        "poll_id", "requested_at", "status_code", "outcome", F.col("vector_count").alias("vectors_fetched"),
        F.when(F.col("outcome") == "ok", F.col("vector_count")).otherwise(0).alias("rows_written"))
    return runner.append_to_files(log, log_path, checkpoint, trigger, available_now)


def clean_stream(spark: SparkSession, raw_folder: str, silver_path: str, checkpoint: str,
                 file_glob: str | None = None, max_bytes: int | None = None, max_files: int | None = None,
                 watermark: str | None = None, trigger: str | None = None,
                 available_now: bool = False, fmt: str = "parquet") -> StreamingQuery:
    """Raw table to silver: validate, deduplicate across micro-batches, stamp, append.

    Without ``watermark`` every key ever emitted stays in the state store, so
    a later copy is never emitted again, however late. With a watermark (for
    example ``"10 minutes"`` on position time) state is bounded and rows
    behind the watermark are dropped. ``max_bytes`` caps each micro-batch's
    input on the reader side. Both tables are stored in the format ``fmt``.
    """
    runner.use_rocksdb_state(spark)
    raw = runner.stream_table(spark, raw_folder, STATE_VECTOR, file_glob, max_bytes=max_bytes, max_files=max_files, fmt=fmt)
    with runner.state_partitions_for(spark, max_bytes):
        return runner.append_to_files(cleaning.clean(raw, watermark=watermark), silver_path, checkpoint,
                                      trigger, available_now, fmt=fmt)


def shared_clean_stream(spark: SparkSession, raw_folder: str, silver_path: str, checkpoint: str,
                        file_glob: str | None = None, max_files: int | None = None, trigger: str | None = None,
                        available_now: bool = False) -> StreamingQuery:
    """Raw table to a silver table stored by day, to which batch jobs write as well.

    Every micro-batch is merged: it adds one row for each report key that
    the table does not hold, whoever wrote it. The table itself is the memory
    of what was seen, so no state is kept, late reports are taken however
    late, and a micro-batch replayed after a failure adds nothing.
    """
    raw = runner.stream_table(spark, raw_folder, STATE_VECTOR, file_glob, max_files=max_files)
    writer = (raw.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, _: daily.merge_reports(batch, silver_path)))
    return runner.with_trigger(writer, trigger, available_now).start()


def _silver(spark: SparkSession, folder: str, file_glob: str | None, max_files: int | None) -> DataFrame:
    return runner.stream_table(spark, folder, CLEAN, file_glob, max_files=max_files)


def _contact_time(df: DataFrame) -> DataFrame:
    """Rows with a usable contact instant, as ``event_time``."""
    return (df.filter(F.col("last_contact").isNotNull() & (F.col("last_contact") <= time.MAX_EPOCH))
            .withColumn("event_time", time.utc_timestamp("last_contact")))


def hourly_windows(silver: DataFrame) -> DataFrame:
    """Hourly event-time windows of contact time per origin country: reports, mean speed, top altitude."""
    return (_contact_time(silver)
            .groupBy("origin_country", F.window("event_time", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("reports"), F.avg("velocity").alias("avg_velocity"),
                 F.max("baro_altitude").alias("max_altitude"))
            .select("origin_country", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "reports", "avg_velocity", "max_altitude"))


def sliding_traffic(silver: DataFrame, length: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Report counts per origin country in windows of ``length`` starting every ``slide``."""
    return (_contact_time(silver)
            .groupBy("origin_country", F.window("event_time", length, slide).alias("w"))
            .agg(F.count(F.lit(1)).alias("reports"), F.avg("velocity").alias("avg_velocity"))
            .select("origin_country", F.col("w.start").alias("window_start"), "reports", "avg_velocity"))


def flight_sessions(silver: DataFrame, gap_seconds: int = 900, event_col: str | None = None) -> DataFrame:
    """Per-aircraft sessions of position time that close after ``gap_seconds`` without a report.

    A report exactly ``gap_seconds`` after the previous one opens a new
    session. Spark's session windows merge sessions that merely touch, so on
    whole-second event times the window gap is one second shorter and the
    second is added back to the session end (last report + ``gap_seconds``).
    ``event_col`` names an existing (watermarked) event-time column.
    """
    timed = silver.filter(time.epoch_in_range("time_position"))
    if event_col is None:
        event_col = "event_time"
        timed = timed.withColumn(event_col, time.utc_timestamp("time_position"))
    return (timed.groupBy("icao24", F.session_window(event_col, f"{gap_seconds - 1} seconds").alias("s"))
            .agg(F.count(F.lit(1)).alias("reports"))
            .select("icao24", F.col("s.start").alias("session_start"),
                    (F.col("s.end") + F.expr("INTERVAL 1 SECOND")).alias("session_end"), "reports"))


def emergency_alerts(silver: DataFrame) -> DataFrame:
    """One alert per (aircraft, emergency code), from the first report showing it."""
    return (silver.filter(F.col("squawk").isin(list(flight.EMERGENCY_SQUAWKS)))
            .select("icao24", "squawk", "time_position", "callsign")
            .dropDuplicates(["icao24", "squawk"]))


def windows_stream(spark: SparkSession, silver_folder: str, table_path: str, checkpoint: str, kind: str = "hourly",
                   file_glob: str | None = None, max_files: int | None = None, trigger: str | None = None,
                   available_now: bool = False) -> StreamingQuery:
    """Keep a table of event-time windows current: ``kind`` is ``hourly`` or ``sliding``.

    No watermark: a late report still updates its window. Updated windows
    are upserted into a change-log table (see ``runner.read_upserted``).
    """
    runner.use_rocksdb_state(spark)
    silver = _silver(spark, silver_folder, file_glob, max_files)
    view = hourly_windows(silver) if kind == "hourly" else sliding_traffic(silver)
    return runner.upsert_stream(view, table_path, checkpoint, WINDOW_KEY, trigger, available_now)


def sessions_stream(spark: SparkSession, silver_folder: str, table_path: str, checkpoint: str,
                    file_glob: str | None = None, max_files: int | None = None, trigger: str | None = None,
                    available_now: bool = False, watermark: str | None = None) -> StreamingQuery:
    """Keep the table of per-aircraft sessions current; a late report merges the sessions it bridges.

    Without ``watermark`` no report is ever too late: the stream upserts the
    time buckets that each batch changes, and ``read_sessions`` puts the
    sessions together. With ``watermark`` (for example ``"6 hours"``)
    Spark's session windows append sessions once the watermark passes their
    end, with state bounded by the watermark and later reports dropped.
    """
    runner.use_rocksdb_state(spark)
    silver = _silver(spark, silver_folder, file_glob, max_files)
    if watermark is None:
        return runner.upsert_stream(sessions.session_buckets(silver), table_path, checkpoint, sessions.BUCKET_KEY, trigger,
                                    available_now)
    timed = silver.withColumn("_wm", time.utc_timestamp("time_position")).withWatermark("_wm", watermark)
    return runner.append_to_files(flight_sessions(timed, event_col="_wm"), table_path, checkpoint,
                                  trigger, available_now)


def read_sessions(spark: SparkSession, table_path: str, watermarked: bool = False) -> DataFrame:
    """The session table written by ``sessions_stream``."""
    if watermarked:
        return spark.read.parquet(table_path)
    return sessions.current_sessions(runner.read_upserted(spark, table_path, sessions.BUCKET_KEY))


def alerts_stream(spark: SparkSession, silver_folder: str, alerts_path: str, checkpoint: str,
                  file_glob: str | None = None, max_files: int | None = None, trigger: str | None = None,
                  available_now: bool = False) -> StreamingQuery:
    """Append an alert the first time each (aircraft, emergency code) appears; never again."""
    runner.use_rocksdb_state(spark)
    view = emergency_alerts(_silver(spark, silver_folder, file_glob, max_files))
    return runner.append_to_files(view, alerts_path, checkpoint, trigger, available_now)


def positions_stream(spark: SparkSession, silver_folder: str, table_path: str, checkpoint: str,
                     file_glob: str | None = None, max_files: int | None = None, trigger: str | None = None,
                     available_now: bool = False) -> StreamingQuery:
    """Upsert each aircraft's newest report into a current-positions table as silver rows arrive."""
    runner.use_rocksdb_state(spark)
    view = aircraft.latest_positions(_silver(spark, silver_folder, file_glob, max_files))
    return runner.upsert_stream(view, table_path, checkpoint, AIRCRAFT_KEY, trigger, available_now)


# Reference SQL (DuckDB, over the silver table as view ``clean_vectors``) for
# the final tables of the windowed streams.

HOURLY_WINDOWS_SQL = f"""
SELECT origin_country, {sql.instant('floor(last_contact / 3600) * 3600')} AS window_start,
       {sql.instant('floor(last_contact / 3600) * 3600 + 3600')} AS window_end,
       count(*) AS reports, avg(velocity) AS avg_velocity, max(baro_altitude) AS max_altitude
FROM clean_vectors WHERE last_contact <= {time.MAX_EPOCH} GROUP BY 1, 2, 3
"""

SLIDING_TRAFFIC_SQL = f"""
WITH w AS (SELECT origin_country, velocity, floor(last_contact / 900) * 900 - k * 900 AS ws
           FROM clean_vectors, (SELECT unnest([0, 1, 2, 3]) AS k)
           WHERE last_contact <= {time.MAX_EPOCH})
SELECT origin_country, {sql.instant('ws')} AS window_start, count(*) AS reports, avg(velocity) AS avg_velocity
FROM w GROUP BY 1, 2
"""

FLIGHT_SESSIONS_SQL = f"""
WITH o AS (SELECT icao24, time_position,
                  lag(time_position) OVER (PARTITION BY icao24 ORDER BY time_position) AS prev
           FROM clean_vectors WHERE {sql.in_range('time_position')}),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR time_position - prev >= 900 THEN 1 ELSE 0 END)
                OVER (PARTITION BY icao24 ORDER BY time_position ROWS UNBOUNDED PRECEDING) AS f FROM o)
SELECT icao24, {sql.instant('min(time_position)')} AS session_start,
       {sql.instant('max(time_position) + 900')} AS session_end, count(*) AS reports
FROM s GROUP BY icao24, f
"""
