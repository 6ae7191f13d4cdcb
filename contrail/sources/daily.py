"""Report tables stored by UTC day of position, which any number of jobs fill and revise.

A file stream's own sink hides what other jobs write to its folder. Here batch
jobs and streams add rows by the same merge: one row per report key that the
table does not hold yet. A micro-batch that is replayed after a failure finds
its keys stored and adds nothing, so no log of batches is needed.

Days are rewritten one by one: the new version is written beside the day's
folder and takes its place by renames, never leaving the day without a whole
version. Jobs that write to the same days take turns.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from contrail.functions import time, validity
from contrail.operators import clean as cleaning
from contrail.schemas import CLEAN, REPORT_KEY, STATE_VECTOR
from contrail.sources import tables

DAY = "position_day"
NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a null partition value
FILE_BYTES = 128 << 20


def by_day(rows: DataFrame) -> DataFrame:
    """``rows`` with the UTC day of their position time, null outside years 1 to 9999."""
    return rows.withColumn(DAY, time.utc_date("time_position"))


def _by_time(rows: DataFrame) -> DataFrame:
    """Rows with their day, dealt out by time: a task writes a few small days or a part of a large one."""
    return by_day(rows).repartitionByRange("time_position")


def _by_file(rows: DataFrame, files: dict[dt.date | None, int]) -> DataFrame:
    """Rows with their day, dealt out so that each day is written as the given number of files."""
    firsts = dict(zip(files, accumulate(files.values(), initial=0)))
    # One short row per day of the calendar.
    known = rows.sparkSession.createDataFrame([(day, firsts[day], n) for day, n in files.items()], "day date, first int, files int")
    task = F.col("first") + F.pmod(F.hash("icao24", "time_position"), F.col("files"))
    return (by_day(rows).join(F.broadcast(known), F.col(DAY).eqNullSafe(F.col("day")))
            .repartitionById(sum(files.values()), task).select(*rows.columns, DAY))


def settle_days(spark: SparkSession, path: str, replaced: Iterable[dt.date | None] = ()) -> None:
    """Put days back whose rewriting stopped between two renames, but for those about to be ``replaced``."""
    for day in _days_in(spark, f"{path.rstrip('/')}/_moving"):
        tables.settle(spark, *_folders(path, day), undo=day not in replaced)


def append_days(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Write ``rows`` as new files of their days."""
    settle_days(rows.sparkSession, path)
    tables.write_table(_by_time(rows), path, mode=mode, partition_by=[DAY], cluster_partitions=False)


def _folders(path: str, day: dt.date | None) -> tuple[str, str, str]:
    """A day's place, its other version, and where it waits between two renames; readers skip the last two."""
    root, name = path.rstrip("/"), f"{DAY}={NO_DAY if day is None else day.isoformat()}"
    return f"{root}/{name}", f"{root}/_previous/{name}", f"{root}/_moving/{name}"


def _days_in(spark: SparkSession, folder: str) -> dict[dt.date | None, str]:
    """The day folders inside ``folder``."""
    files, new_path = tables.storage(spark, folder)
    names = [f.getPath().getName() for f in files.listStatus(new_path(folder))] if files.exists(new_path(folder)) else []
    found = [name.split("=", 1)[1] for name in names if name.startswith(f"{DAY}=")]
    return {None if day == NO_DAY else dt.date.fromisoformat(day): f"{folder}/{DAY}={day}" for day in found}


def read_days(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The whole table in its declared layout, and the day column, by which scans are pruned.

    A day whose rewriting stopped between two renames is read where it waits.
    """
    dated = StructType([*schema.fields, StructField(DAY, DateType())])
    whole = spark.read.schema(dated).parquet(path).select(*dated.fieldNames())
    for day, folder in _days_in(spark, f"{path.rstrip('/')}/_moving").items():
        if tables.standing(spark, _folders(path, day)[0], folder) == folder:
            whole = whole.union(spark.read.schema(schema).parquet(folder).select(*schema.fieldNames(), F.lit(day).cast("date").alias(DAY)))
    return whole


def on_days(rows: DataFrame, days: list[dt.date | None]) -> DataFrame:
    """The rows of some days, as a condition that skips the other days' folders."""
    dated = [F.lit(day) for day in days if day is not None]
    return rows.where((F.col(DAY).isin(dated) if dated else F.lit(False)) | (F.col(DAY).isNull() if None in days else F.lit(False)))


def days_of(rows: DataFrame) -> list[dt.date | None]:
    """The days that ``rows`` has, a list that grows with the calendar only."""
    return [r[0] for r in (rows if DAY in rows.columns else by_day(rows)).select(DAY).distinct().collect()]


def replace_days(rows: DataFrame, path: str, days: list[dt.date | None], files: dict[dt.date | None, int] | None = None) -> None:
    """Make ``rows`` the whole content of ``days``, and leave all other days alone.

    ``rows`` may read the table. Each day changes at once; if the job fails,
    every day holds either its old or its new rows, and none is missing. The
    old versions stay hidden in the table's folder until days are replaced
    again. ``files`` sets how many files each day gets; by default adaptive
    execution decides.
    """
    spark, root = rows.sparkSession, path.rstrip("/")
    stored = tables.stored_schema(spark, path)
    if stored is not None and any(tables.schema_difference(by_day(rows).schema, stored).values()):
        raise tables.SchemaMismatchError(f"days of {path} can't be replaced by rows with other columns")
    settle_days(spark, path, days)
    dealt = _by_file(rows, files) if files else _by_time(rows)
    (dealt.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(DAY)
     .parquet(f"{root}/_previous"))
    storage, new_path = tables.storage(spark, path)
    storage.mkdirs(new_path(f"{root}/_moving"))
    for day in days:
        storage.mkdirs(new_path(_folders(path, day)[1]))  # an empty folder stands for a day without rows
        tables.exchange(spark, *_folders(path, day))


def forget_replaced(spark: SparkSession, path: str) -> None:
    """Overwrite the old versions of replaced days, so that none of their rows is left on disk."""
    spark.range(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/_previous")


def merge_reports(raw: DataFrame, path: str, at: dt.datetime | None = None) -> None:
    """Clean ``raw`` and add one row for each key that the table at ``path`` does not hold; start the table if there is none.

    Only keys stored for the same days are read. Rows get one ingestion stamp,
    the time of this run unless ``at`` is given. Running it again adds nothing.
    """
    spark = raw.sparkSession
    settle_days(spark, path)
    passing = cleaning.validate(raw.select(*STATE_VECTOR.fieldNames()))
    append_days(cleaning.stamp(_not_held(cleaning.deduplicate(passing), path, days_of(passing)), at), path)


def _not_held(rows: DataFrame, path: str, days: list[dt.date | None]) -> DataFrame:
    """The rows, all of ``days``, whose report key the cleaned table at ``path`` does not hold."""
    if tables.stored_schema(rows.sparkSession, path) is None:
        return rows
    held = on_days(read_days(rows.sparkSession, path, CLEAN), days).select(*(F.col(k).alias(f"held_{k}") for k in REPORT_KEY))
    same = [rows[k].eqNullSafe(held[f"held_{k}"]) for k in REPORT_KEY]
    return rows.join(held, same[0] & same[1] & same[2], "left_anti")


def backfill_day(raw: DataFrame, path: str, day: dt.date, at: dt.datetime | None = None) -> None:
    """Replace the rows of one UTC day in the cleaned table by what ``raw`` gives for it, even if that is nothing."""
    first = (day - dt.date(1970, 1, 1)).days * 86400
    replace_days(cleaning.clean(raw.where(F.col("time_position").between(first, first + 86399)), at), path, [day])


def archive_before(spark: SparkSession, path: str, archive_path: str, instant: dt.datetime) -> None:
    """Move the cleaned rows whose position is older than ``instant`` (UTC) to an archive, also stored by day.

    They are copied first and taken out then. After a failure in between,
    the next run copies only what the archive lacks.
    """
    for table in (path, archive_path):
        settle_days(spark, table)
    rows = read_days(spark, path, CLEAN)
    old = F.col("time_position") < int(instant.replace(tzinfo=dt.timezone.utc).timestamp())
    days = days_of(rows.where(old))
    if days:
        touched = on_days(rows, days).drop(DAY)
        append_days(_not_held(touched.where(old), archive_path, days), archive_path)
        replace_days(touched.where(~old), path, days)
        forget_replaced(spark, path)


def recover_rejects(raw: DataFrame, path: str, at: dt.datetime | None = None) -> DataFrame:
    """Repair the raw rows that cleaning rejects, add those that then pass to the cleaned table, and return them.

    A row is added only if the table lacks its key, so a second run adds none.
    """
    at = at or dt.datetime.now(dt.timezone.utc)
    merge_reports(cleaning.repair(raw.where(~validity.passes_all())), path, at)
    return read_days(raw.sparkSession, path, CLEAN).where(F.col("ingestion_timestamp") == F.lit(at)).drop(DAY)


def compact(spark: SparkSession, path: str, schema: StructType = CLEAN, file_bytes: int = FILE_BYTES) -> None:
    """Rewrite the days that have more files than their size needs; no row changes.

    The files are counted from the storage's listing, one call per day; only
    the crowded days are read.
    """
    settle_days(spark, path)
    files, new_path = tables.storage(spark, path)
    sizes = {day: files.getContentSummary(new_path(folder)) for day, folder in _days_in(spark, path.rstrip("/")).items()}
    needed = {day: max(1, math.ceil(size.getLength() / file_bytes)) for day, size in sizes.items()}
    crowded = {day: needed[day] for day, size in sizes.items() if size.getFileCount() > needed[day]}
    if crowded:
        replace_days(on_days(read_days(spark, path, schema), list(crowded)).drop(DAY), path, list(crowded), crowded)
