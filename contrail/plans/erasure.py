"""Deleting aircraft from all three table layers, as a privacy request demands."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import time
from contrail.operators import summary
from contrail.plans import publish
from contrail.schemas import CLEAN, HOURLY, HOURLY_COLUMNS, STATE_VECTOR
from contrail.sources import daily
from contrail.sources.tables import forget_previous, read_table


def _plain(aircraft: Column) -> Column:
    return F.lower(F.regexp_replace(aircraft, r"(?U)^\s+|\s+\z", ""))


def is_one_of(aircraft_ids: list[str]) -> Column:
    """Whether a report is of one of these aircraft, whatever the case of the id and the white space around it."""
    same = (_plain(F.col("icao24")) == _plain(F.lit(wanted)) for wanted in aircraft_ids)
    return F.coalesce(reduce(or_, same, F.lit(False)), F.lit(False))


def _erase_reports(spark: SparkSession, path: str, schema, gone: Column) -> None:
    """Rewrite the days on which a table stored by day has such rows, and forget their old versions."""
    rows = daily.read_days(spark, path, schema)
    days = daily.days_of(rows.where(gone))
    if days:
        daily.replace_days(daily.on_days(rows, days).where(~gone).drop(daily.DAY), path, days)
    daily.forget_replaced(spark, path)


def _erase_from_gold(spark: SparkSession, silver_path: str, gold_path: str, gone: Column) -> None:
    """Recompute the hours in which silver has such rows from its other rows; hours without any are dropped."""
    silver = daily.read_days(spark, silver_path, CLEAN)
    erased = silver.where(gone)
    hour = {"date": time.utc_date("last_contact"), "hour": time.utc_hour("last_contact")}
    touched = erased.select(*(column.alias(f"t_{name}") for name, column in hour.items())).distinct()
    if not touched.head(1):
        return
    in_touched = F.col("date").eqNullSafe(F.col("t_date")) & F.col("hour").eqNullSafe(F.col("t_hour"))
    near = silver.where(publish.on_days_of(erased, "last_contact") | ~time.epoch_in_range("last_contact"))
    left = near.where(~gone).withColumns(hour).join(touched, in_touched, "left_semi").drop("date", "hour")
    kept = read_table(spark, gold_path, HOURLY).join(touched, in_touched, "left_anti")
    publish.publish_gold(kept.select(*HOURLY_COLUMNS).unionByName(summary.hourly_summary(left)), gold_path)


def erase_aircraft(spark: SparkSession, aircraft_ids: list[str], raw_path: str, silver_path: str, gold_path: str) -> DataFrame:
    """Delete all reports of the given aircraft from raw and silver, both stored by day, and from gold; return gold.

    All other rows stay as they were, repeated ones included. Gold comes
    first, since silver tells which of its hours to recompute: a run that
    failed leaves every table whole, and the next one completes the deletion.
    No old version with the deleted rows is left beside the tables.
    """
    for path in (silver_path, raw_path):
        daily.settle_days(spark, path)
    gone = is_one_of(aircraft_ids)
    _erase_from_gold(spark, silver_path, gold_path, gone)
    forget_previous(spark, gold_path)
    _erase_reports(spark, silver_path, CLEAN, gone)
    _erase_reports(spark, raw_path, STATE_VECTOR, gone)
    return read_table(spark, gold_path, HOURLY)
