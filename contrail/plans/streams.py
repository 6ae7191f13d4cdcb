"""Bounded runs of the streaming jobs over a folder of tables.

Each job streams a table of the folder (``<tables_dir>/<name>.parquet``)
through its query with ``availableNow``, so it processes everything present
and stops, then returns the sink table read back. Sinks and checkpoints go to
new folders under the session's shared checkpoint folder unless given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import summary
from contrail.plans import publish
from contrail.plans import tables_dir as tables
from contrail.schemas import CLEAN, STATE_VECTOR
from contrail.sources import daily
from contrail.sources.tables import is_single_file, read_table, table_path
from contrail.streaming import jobs, runner
from contrail.workspace import scratch_path

# Input cap per micro-batch of the rate-limited cleaning stream, in bytes.
CLEAN_BATCH_BYTES = 10_000_000


def stream_location(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Where to stream table ``name`` from: (folder, file name filter).

    A table stored as one file (``<tables_dir>/<name>.parquet``) is streamed
    from the tables folder with a file-name filter; a table stored as a
    folder of part files is streamed from that folder.
    """
    path = table_path(tables_dir, name)
    if is_single_file(spark, path):
        return tables_dir, f"{name}.parquet"
    return path, None


def run_clean_stream(spark: SparkSession, tables_dir: str, silver_path: str | None = None,
                     checkpoint: str | None = None, recorder: runner.LifecycleRecorder | None = None,
                     **options) -> tuple[DataFrame, list]:
    """Clean the raw table as a stream until drained; return (silver table, progress reports).

    Progress of every micro-batch is reported (logged) as the stream runs by
    a listener, ``recorder`` or one attached for this run, and the returned
    reports are the ones it collected.
    """
    own = recorder is None
    if own:
        recorder = runner.LifecycleRecorder()
        spark.streams.addListener(recorder)
    try:
        return _drain_clean_stream(spark, tables_dir, silver_path, checkpoint, recorder, **options)
    finally:
        if own:
            spark.streams.removeListener(recorder)


def _drain_clean_stream(spark: SparkSession, tables_dir: str, silver_path: str | None, checkpoint: str | None,
                        recorder: runner.LifecycleRecorder, **options) -> tuple[DataFrame, list]:
    silver_path = silver_path or scratch_path(spark, "silver")
    checkpoint = checkpoint or scratch_path(spark, "silver-checkpoint")
    folder, glob = stream_location(spark, tables_dir, tables.RAW)
    query = jobs.clean_stream(spark, folder, silver_path, checkpoint, file_glob=glob, available_now=True, **options)
    runner.run_until_drained(query)
    return read_table(spark, silver_path, CLEAN), recorder.progress_of(query)


def clean_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_clean_stream(spark, tables_dir)[0]


def rate_limited_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_clean_stream(spark, tables_dir, max_bytes=CLEAN_BATCH_BYTES)[0]


def stream_dedup_watermark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_clean_stream(spark, tables_dir, watermark="10 minutes")[0]


def stream_progress_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning stream's per-batch progress, with start and stop recorded by a listener."""
    recorder = runner.LifecycleRecorder()
    spark.streams.addListener(recorder)
    try:
        _, progress = run_clean_stream(spark, tables_dir, recorder=recorder)
    finally:
        spark.streams.removeListener(recorder)
    return runner.progress_table(spark, progress)


def _silver_view(spark: SparkSession, tables_dir: str, start, label: str) -> str:
    path = scratch_path(spark, label)
    folder, glob = stream_location(spark, tables_dir, tables.SILVER)
    query = start(spark, folder, path, scratch_path(spark, f"{label}-checkpoint"), file_glob=glob,
                  available_now=True)
    runner.run_until_drained(query)
    return path


def stream_hourly_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = _silver_view(spark, tables_dir, jobs.windows_stream, "hourly-windows")
    return runner.read_upserted(spark, path, jobs.WINDOW_KEY)


def stream_sliding_traffic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    def start(*args, **kw):
        return jobs.windows_stream(*args, kind="sliding", **kw)

    path = _silver_view(spark, tables_dir, start, "sliding-traffic")
    return runner.read_upserted(spark, path, jobs.WINDOW_KEY)


def stream_flight_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = _silver_view(spark, tables_dir, jobs.sessions_stream, "flight-sessions")
    return jobs.read_sessions(spark, path)


def stream_emergency_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = _silver_view(spark, tables_dir, jobs.alerts_stream, "alerts")
    return spark.read.parquet(path)


def current_positions_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = _silver_view(spark, tables_dir, jobs.positions_stream, "positions")
    runner.compact_upserts(spark, path, jobs.AIRCRAFT_KEY)
    return read_table(spark, path).select(*CLEAN.fieldNames())


def run_end_to_end(spark: SparkSession, polls_folder: str, polls_glob: str | None, work: str) -> DataFrame:
    """Landed polls to raw to silver to gold in one bounded run; returns the gold table.

    Two drained streams (ingest, then clean) followed by the batch rebuild of
    gold, each writing its own table under ``work``. Silver is merged, not
    appended as rows happen to arrive, so of differing copies of a report every
    run keeps the same one.
    """
    raw_path, silver_path, gold_path = f"{work}/raw", f"{work}/silver", f"{work}/gold"
    runner.run_until_drained(jobs.ingest_stream(spark, polls_folder, raw_path, f"{work}/raw-checkpoint",
                                                file_glob=polls_glob, available_now=True))
    runner.run_until_drained(jobs.shared_clean_stream(spark, raw_path, silver_path, f"{work}/silver-checkpoint",
                                                      available_now=True))
    silver = daily.read_days(spark, silver_path, CLEAN)
    return publish.publish_gold(summary.hourly_summary(silver), gold_path)


def end_to_end_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder, glob = stream_location(spark, tables_dir, tables.POLLS)
    return run_end_to_end(spark, folder, glob, scratch_path(spark, "end-to-end"))


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """A raw table written by the ingest stream, in its declared layout."""
    return read_table(spark, path, STATE_VECTOR)
