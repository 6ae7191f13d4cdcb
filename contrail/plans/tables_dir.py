"""Loading the three layers from a folder of tables (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.schemas import CLEAN, POLL, STATE_VECTOR
from contrail.sources.tables import read_table, table_path

POLLS = "polls"
RAW = "state_vectors"
SILVER = "clean_vectors"

_SCHEMAS = {POLLS: POLL, RAW: STATE_VECTOR, SILVER: CLEAN}


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the folder, in its declared layout."""
    return read_table(spark, table_path(tables_dir, name), _SCHEMAS[name])


def polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, POLLS)


def raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, RAW)


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, SILVER)
