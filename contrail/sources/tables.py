"""Reading and writing tables by path, with the schema checks a table format would give.

Plain Parquet accepts any columns on append and forgets declared types of
partition columns, so ``write_table`` compares the incoming schema with the
stored one before it writes, and ``read_table`` restores declared order and
types on read. ``fmt`` passes through to other formats (such as ``delta``)
on clusters that have them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contrail.schemas import type_spelling


class SchemaMismatchError(ValueError):
    """An incoming DataFrame's columns differ from the stored table's."""


class StreamedTableError(ValueError):
    """A batch write into a table that a stream writes: readers would never see its rows."""


class BatchTableError(ValueError):
    """A stream into a table that a batch job wrote: readers would no longer see the old rows."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of tables (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Batch scan of a whole table; with ``schema``, columns come back in declared order and types."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(standing(spark, path) if fmt == "parquet" else path)
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def stored_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> StructType | None:
    """Schema of the table at ``path``, or None when nothing is stored there yet."""
    try:
        return spark.read.format(fmt).load(standing(spark, path) if fmt == "parquet" else path).schema
    except AnalysisException:
        return None


def _describe(schema: StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def schema_difference(incoming: StructType, stored: StructType) -> dict[str, list[str]]:
    """Columns added, missing and retyped in ``incoming`` relative to ``stored``."""
    a, b = _describe(incoming), _describe(stored)
    return {
        "added": [c for c in a if c not in b],
        "missing": [c for c in b if c not in a],
        # A partition column whose only value is null reads back without a type.
        "retyped": [f"{c}: {b[c]} -> {a[c]}" for c in a if c in b and b[c] not in (a[c], "void")],
    }


def storage(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and a function making its path objects."""
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return new_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), new_path


def is_single_file(spark: SparkSession, path: str) -> bool:
    """Whether a table is one file rather than a folder of them."""
    files, new_path = storage(spark, path)
    return files.getFileStatus(new_path(path)).isFile()


def refuse_batch_written(spark: SparkSession, path: str) -> None:
    """Raise if a folder holds files that no stream wrote, since a stream's file log would hide them from readers."""
    files, new_path = storage(spark, path)
    if files.exists(new_path(path)) and not files.exists(new_path(f"{path.rstrip('/')}/_spark_metadata")):
        if any(not f.getPath().getName().startswith(("_", ".")) for f in files.listStatus(new_path(path))):
            raise BatchTableError(f"{path} has rows that a batch job wrote; stream to another table, or merge into one stored by day")


def _refuse_streamed(spark: SparkSession, path: str) -> None:
    """Raise if a stream's file log lists the table's files, since readers then ignore all others."""
    files, new_path = storage(spark, path)
    if files.exists(new_path(f"{path.rstrip('/')}/_spark_metadata")):
        raise StreamedTableError(f"{path} is written by a stream; write its rows through that stream or to another table")


def _rename(files, source, target) -> None:
    if not files.rename(source, target):
        raise OSError(f"{source} could not be renamed to {target}")


def _beside(path: str) -> tuple[str, str]:
    """Beside a table: its other version (the last one, or the next while it is written), and where it waits between two renames."""
    return f"{path.rstrip('/')}-previous", f"{path.rstrip('/')}-moving"


def settle(spark: SparkSession, place: str, other: str, moving: str, undo: bool = True) -> None:
    """Finish an exchange that stopped half way, or undo it, so that a table stands in its place again.

    Without ``undo`` a version that waits stays where it is, for a job that
    reads it there and replaces it.
    """
    files, new_path = storage(spark, place)
    if files.exists(new_path(moving)):
        if files.exists(new_path(place)):
            _rename(files, new_path(moving), new_path(other))
        elif undo:
            _rename(files, new_path(moving), new_path(place))


def exchange(spark: SparkSession, place: str, other: str, moving: str) -> None:
    """Put the folder at ``other`` in ``place``, and what stood there at ``other``.

    There is no moment without a whole version: if the process stops between
    the renames, the old one is at ``moving``, where ``read_table`` finds it
    and the next write puts it back.
    """
    files, new_path = storage(spark, place)
    if files.exists(new_path(place)):
        _rename(files, new_path(place), new_path(moving))
    _rename(files, new_path(other), new_path(place))
    if files.exists(new_path(moving)):
        _rename(files, new_path(moving), new_path(other))


def standing(spark: SparkSession, path: str, moving: str | None = None) -> str:
    """Where a table can be read: its path, or where it waits if an exchange stopped half way."""
    files, new_path = storage(spark, path)
    moving = moving or _beside(path)[1]
    return moving if not files.exists(new_path(path)) and files.exists(new_path(moving)) else path


def forget_previous(spark: SparkSession, path: str) -> None:
    """Overwrite the last version, which overwrites keep beside the table, with an empty one."""
    spark.range(0).write.mode("overwrite").parquet(_beside(path)[0])


def write_table(df: DataFrame, path: str, mode: str | None = None, partition_by: list[str] | None = None,
                merge_schema: bool = False, fmt: str = "parquet", cluster_partitions: bool = True) -> None:
    """Write ``df`` to the table at ``path``.

    ``mode`` defaults to append. An append must match the stored columns
    exactly, whatever ``merge_schema`` says. An overwrite replaces the whole
    table, including partitions absent from ``df``; it may add columns only
    with ``merge_schema``, and then keeps the stored columns first. With
    ``partition_by`` each partition value gets its own folder; rows are first
    clustered by those columns (when ``cluster_partitions``) so each folder is
    written by few tasks instead of every task writing a small file to each.

    A Parquet overwrite is written in full beside the table and then takes its
    place, so ``df`` may read the table it replaces, and a failed write leaves
    the table as it was. The replaced version stays at ``<path>-previous``
    until the next overwrite, which is written there; one job at a time may
    overwrite a table. Parquet tables that a stream writes are refused.
    """
    mode = mode or "append"
    if fmt == "parquet":
        _refuse_streamed(df.sparkSession, path)
        settle(df.sparkSession, path, *_beside(path), undo=mode != "overwrite")
    stored = stored_schema(df.sparkSession, path, fmt)
    if stored is not None:
        diff = schema_difference(df.schema, stored)
        changed = any(diff.values())
        if changed and (mode == "append" or (mode == "overwrite" and (not merge_schema or diff["retyped"]))):
            raise SchemaMismatchError(f"{mode} to {path} refused; columns differ from the stored table: {diff}")
        if changed:
            # Merge on overwrite: stored columns first (null where absent), then the new ones.
            cols = [F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                    for f in stored.fields]
            cols += [F.col(c) for c in diff["added"]]
            df = df.select(*cols)
        elif mode == "append":
            df = df.select(*stored.fieldNames())
    writer_df = df
    if partition_by and cluster_partitions:
        writer_df = _cluster_by(df, partition_by)
    writer = writer_df.write.format(fmt).mode(mode)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "static")
    if merge_schema:
        writer = writer.option("mergeSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if mode == "overwrite" and fmt == "parquet":
        writer.save(_beside(path)[0])
        exchange(df.sparkSession, path, *_beside(path))
    else:
        writer.save(path)


def _cluster_by(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Hash-cluster rows by the partition columns so each folder is written by one task.

    The explicit task count keeps adaptive execution from coalescing the
    clusters into a few tasks that would then write many folders one after
    another.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *partition_by)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Overwrite only the partitions that ``df`` holds rows for; leave the others alone."""
    if fmt == "parquet":
        _refuse_streamed(df.sparkSession, path)
    (_cluster_by(df, partition_by).write.format(fmt).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).save(path))


def schema_check(stored: StructType, declared: StructType) -> list[tuple]:
    """Compare a stored schema with a declared layout, column by column.

    One entry per declared column (with its 0-based position) and per stored
    column that is not declared: (column_name, position, declared_type,
    actual_type, matches). Types are spelt in DDL, LONG as BIGINT.
    """
    actual = {f.name: type_spelling(f.dataType) for f in stored.fields}
    rows = []
    for i, f in enumerate(declared.fields):
        want, got = type_spelling(f.dataType), actual.get(f.name)
        rows.append((f.name, i, want, got, got is not None and got == want))
    declared_names = set(declared.fieldNames())
    rows += [(f.name, None, None, actual[f.name], False) for f in stored.fields if f.name not in declared_names]
    return rows


SCHEMA_CHECK_COLUMNS = "column_name STRING, position INT, declared_type STRING, actual_type STRING, matches BOOLEAN"
