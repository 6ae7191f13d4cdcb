"""Reading corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.workspace import scratch_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once under the session's shared checkpoint folder and read back.

    Later steps then start from files every executor can reach, so a lost
    executor costs only its own tasks, never the steps before.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_sample(hashed: Column, wanted: int, rows: int) -> Column:
    """Whether a row belongs to a sample of about ``wanted`` of ``rows``, by 63 bits of a hash of it.

    The share is never rounded to nothing: a table of any length gives a sample.
    """
    share = min(1.0, wanted / max(rows, 1))
    return F.shiftrightunsigned(hashed, 1) <= min(int(share * 2 ** 63), 2 ** 63 - 1)


def refuse_empty(sample: list, wanted: int, rows: int, what: str) -> None:
    """Raise if nothing was drawn although ``rows`` exceed the sample; a model fitted without it would be useless."""
    if rows > wanted and not sample:
        raise ValueError(f"none of {rows} {what} was found in the table to learn from")
