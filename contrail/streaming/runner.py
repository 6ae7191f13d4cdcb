"""Stream plumbing: file-stream sources, sinks, bounded runs and progress reporting.

Sources read a folder of files with a declared schema, oldest files first.
Sinks keep their offsets (and any state) in a checkpoint folder, so a
restarted query resumes where it stopped without losing or repeating rows.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.types import StructType

from contrail.sources.tables import read_table, refuse_batch_written, write_table

log = logging.getLogger("contrail.streaming")

# The cleaning stream's micro-batch interval.
DEFAULT_TRIGGER = "10 seconds"

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_ROCKSDB_CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk, incremental
    checkpoints) unless the session already names a state store provider.

    Deduplication without a watermark keeps every key ever seen, which would
    outgrow the default in-memory store on a long-running stream.
    """
    if spark.conf.get(_STATE_PROVIDER, None) in (None, ""):
        spark.conf.set(_STATE_PROVIDER, _ROCKSDB_PROVIDER)
    if spark.conf.get(_ROCKSDB_CHANGELOG, None) in (None, ""):
        spark.conf.set(_ROCKSDB_CHANGELOG, "true")


_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# State partitions of a stream with capped micro-batches: one for so much input of a batch, but a few at least.
STATE_PARTITION_BYTES, FEWEST_STATE_PARTITIONS = 1_000_000, 16


@contextmanager
def state_partitions_for(spark: SparkSession, max_bytes: int | None) -> Iterator[None]:
    """Let a stream started inside split its state by what one micro-batch reads, not by the whole table.

    Every micro-batch runs a task for each state partition, and each task
    reports on all of them to the driver. Small batches over a session's many
    shuffle partitions would send the driver more than they read. Without
    ``max_bytes`` the session's number stays. A restarted stream keeps the
    number in its checkpoint.
    """
    usual = spark.conf.get(_SHUFFLE_PARTITIONS)
    if max_bytes:
        enough = max(FEWEST_STATE_PARTITIONS, max_bytes // STATE_PARTITION_BYTES)
        spark.conf.set(_SHUFFLE_PARTITIONS, str(min(int(usual), enough)))
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, usual)


# Formats that are plain files: a stream of them needs a schema. Others, such as delta, carry their own.
FILE_FORMATS = {"avro", "csv", "json", "orc", "parquet", "text", "xml"}


def stream_table(spark: SparkSession, folder: str, schema: StructType, file_glob: str | None = None,
                 max_bytes: int | None = None, max_files: int | None = None, fmt: str = "parquet") -> DataFrame:
    """A folder of table files as a stream: existing files first, then new arrivals.

    ``max_bytes`` caps the input of one micro-batch (always at least one
    file); ``max_files`` caps the number of files. Only one of them may be set.
    Tables of a format that carries its own schema are read by that.
    """
    if max_bytes and max_files:
        raise ValueError("set either max_bytes or max_files, not both")
    reader = spark.readStream.format(fmt)
    if fmt in FILE_FORMATS:
        reader = reader.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(folder)


def with_trigger(writer, trigger: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger or DEFAULT_TRIGGER)


def append_to_files(df: DataFrame, path: str, checkpoint: str, trigger: str | None = None,
                    available_now: bool = False, name: str | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Append a stream to a table folder, exactly once (the file sink's commit log).

    A folder that a batch job filled is refused, because the log would hide its rows.
    """
    if fmt in FILE_FORMATS:
        refuse_batch_written(df.sparkSession, path)
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger, available_now).start()


# Micro-batches after which a change log is cut down to the latest row of each key.
COMPACT_EVERY = 100


def upsert_log_sink(path: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that appends each batch's updated rows, tagged with the batch id.

    The folder is a change log: ``read_upserted`` returns the latest version
    of every key. A replayed batch after a failure writes the same batch id
    again, which the reader collapses, so the table stays exactly-once. Every
    ``COMPACT_EVERY`` batches the log is compacted, so it never holds more
    than the table and the changes since.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_table(batch.withColumn("_batch_id", F.lit(batch_id).cast("bigint")), path)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            compact_upserts(batch.sparkSession, path, keys)

    return write


def _latest(log: DataFrame, keys: list[str]) -> DataFrame:
    latest = F.max_by(F.struct(*log.columns), F.col("_batch_id"))
    return log.groupBy(*keys).agg(latest.alias("r")).select(*(F.col(f"r.{c}").alias(c) for c in log.columns))


def compact_upserts(spark: SparkSession, path: str, keys: list[str]) -> None:
    """Rewrite a change log to one row per key. No stream may be writing to it elsewhere."""
    write_table(_latest(read_table(spark, path), keys), path, mode="overwrite")


def read_upserted(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The current table of an upsert change log: each key's row from its latest batch."""
    return _latest(read_table(spark, path), keys).drop("_batch_id")


def upsert_stream(df: DataFrame, path: str, checkpoint: str, keys: list[str], trigger: str | None = None,
                  available_now: bool = False, output_mode: str = "update") -> StreamingQuery:
    """Run an aggregating stream whose updated rows are upserted by ``keys`` into a change-log table."""
    writer = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_log_sink(path, keys)))
    return with_trigger(writer, trigger, available_now).start()


def run_until_drained(query: StreamingQuery) -> list[dict]:
    """Wait for a bounded (``availableNow``) query to finish; return its progress reports.

    Raises the query's own exception if it failed.
    """
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.id} failed: {query.exception()}")
    return [dict(p) if not isinstance(p, dict) else p for p in query.recentProgress]


PROGRESS_SCHEMA = "query_id STRING, batch_id BIGINT, num_input_rows BIGINT, input_rows_per_second DOUBLE, is_idle BOOLEAN"


def progress_table(spark: SparkSession, progress: list) -> DataFrame:
    """One row per completed micro-batch: query id, batch id, input rows, rate and idleness.

    Built from the query's progress reports, which are driver-side metadata
    (one small record per batch), never from the data.
    """
    rows = []
    for p in progress:
        p = p if isinstance(p, dict) else dict(p)
        n = int(p.get("numInputRows", 0) or 0)
        rate = p.get("processedRowsPerSecond")
        rows.append((str(p["id"]), int(p["batchId"]), n, float(rate) if rate is not None else None, n == 0))
    return spark.createDataFrame(rows, PROGRESS_SCHEMA)


class LifecycleRecorder(StreamingQueryListener):
    """Records query start, every micro-batch's progress and stop, as the stream runs.

    A query's own ``recentProgress`` keeps only its last batches; this keeps
    one small record per batch for the whole run.
    """

    def __init__(self):
        self.events: list[tuple[str, str]] = []
        self.progress: list[dict] = []
        self.stopped: set[str] = set()

    def onQueryStarted(self, event):
        self.events.append(("started", str(event.id)))
        log.info("stream %s started", event.id)

    def onQueryProgress(self, event):
        p = event.progress
        self.progress.append({"id": str(p.id), "batchId": p.batchId, "numInputRows": p.numInputRows,
                              "processedRowsPerSecond": p.processedRowsPerSecond})
        log.info("stream %s batch %s: %s input rows, %s rows/s", p.id, p.batchId, p.numInputRows,
                 p.processedRowsPerSecond)

    def onQueryIdle(self, event):
        self.events.append(("idle", str(event.id)))

    def onQueryTerminated(self, event):
        self.events.append(("terminated", str(event.id)))
        self.stopped.add(str(event.id))
        log.info("stream %s stopped", event.id)

    def progress_of(self, query: StreamingQuery, wait_s: float = 120.0) -> list[dict]:
        """All progress records of ``query``, once its stop has been delivered (events arrive in order, but later).

        Raises ``TimeoutError`` if it isn't within ``wait_s``, since records may then be missing.
        """
        import time as _time

        deadline = _time.monotonic() + wait_s
        while str(query.id) not in self.stopped:
            if _time.monotonic() > deadline:
                raise TimeoutError(f"stream {query.id}: progress is incomplete after {wait_s} s")
            _time.sleep(0.05)
        return [p for p in self.progress if p["id"] == str(query.id)]
