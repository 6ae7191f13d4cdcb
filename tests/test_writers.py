"""Table writers: append, overwrite, partitions and schema drift."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import same_multiset
from contrail.operators import enrich, summary
from contrail.plans import publish, streams, tables_dir
from contrail.schemas import CLEAN, HOURLY
from contrail.sources.tables import SchemaMismatchError, StreamedTableError, read_table, replace_partitions, write_table
from contrail.workspace import scratch_path


@pytest.fixture(scope="module")
def silver(spark, sf001):
    return read_table(spark, f"{sf001}/clean_vectors.parquet", CLEAN)


def test_default_mode_appends(spark, silver):
    path = scratch_path(spark, "t")
    write_table(silver.limit(10), path, mode="overwrite")
    write_table(silver.limit(5), path)
    assert spark.read.parquet(path).count() == 15


def test_overwrite_replaces_absent_partitions(spark, silver):
    gold = summary.hourly_summary(silver)
    path = scratch_path(spark, "gold")
    publish.publish_gold(gold, path)
    one_hour = gold.filter((F.col("hour") == 5) & F.col("date").isNotNull())
    publish.publish_gold(one_hour, path)
    assert same_multiset(read_table(spark, path, HOURLY), one_hour)


def test_partitioned_gold_round_trip_keeps_null_partition(spark, silver):
    gold = summary.hourly_summary(silver)
    back = publish.publish_gold(gold, scratch_path(spark, "gold"))
    assert back.columns == HOURLY.fieldNames() and back.schema == HOURLY
    assert back.filter(F.col("date").isNull()).count() == gold.filter(F.col("date").isNull()).count() > 0
    assert same_multiset(back, gold)


def test_merge_schema_only_on_overwrite(spark, silver):
    path = scratch_path(spark, "t")
    write_table(silver, path, mode="overwrite")
    wide = enrich.enrich(silver)
    with pytest.raises(SchemaMismatchError):
        write_table(wide, path, mode="overwrite")
    assert spark.read.parquet(path).columns == CLEAN.fieldNames()
    for merge in (False, True):
        with pytest.raises(SchemaMismatchError):
            write_table(wide, path, mode="append", merge_schema=merge)
    assert spark.read.parquet(path).count() == silver.count()
    write_table(wide, path, mode="overwrite", merge_schema=True)
    assert spark.read.parquet(path).columns == wide.columns


def test_incremental_refresh_equals_full_rebuild(spark, sf001, silver):
    full = summary.hourly_summary(silver)
    cutoffs = [r[0] for r in silver.select("ingestion_timestamp").distinct().orderBy("ingestion_timestamp").collect()]
    for cutoff in (cutoffs[0], cutoffs[len(cutoffs) // 3], cutoffs[-1]):
        refreshed = publish.gold_refresh_incremental_job(spark, sf001, cutoff=cutoff)
        assert same_multiset(refreshed, full)


def test_layout_round_trips_through_ddl(spark):
    from contrail import schemas
    for layout in (schemas.STATE_VECTOR, schemas.CLEAN, schemas.CLEAN_DECLARED, schemas.HOURLY, schemas.POLL):
        assert schemas.from_ddl(schemas.ddl(layout)) == layout
    text = "icao24 STRING,\ntime_position LONG"
    assert schemas.from_ddl(text).fieldNames() == ["icao24", "time_position"]


def test_overwrite_may_read_the_table_it_replaces(spark, silver):
    path = scratch_path(spark, "t")
    write_table(silver.limit(600), path, mode="overwrite")
    write_table(enrich.enrich(spark.read.parquet(path)), path, mode="overwrite", merge_schema=True)
    assert spark.read.parquet(path).count() == 600


def test_failed_overwrite_leaves_the_old_table(spark, silver):
    path = scratch_path(spark, "t")
    write_table(silver.limit(600), path, mode="overwrite")
    failing = silver.withColumn("callsign", F.when(F.col("latitude") > 0, F.raise_error(F.lit("stop"))).otherwise("x"))
    with pytest.raises(Exception, match="stop"):
        write_table(failing, path, mode="overwrite")
    assert spark.read.parquet(path).count() == 600


def test_batch_writes_into_a_streamed_table_are_refused(spark, sf001, silver):
    path = scratch_path(spark, "t")
    streams.run_clean_stream(spark, sf001, path)
    before = spark.read.parquet(path).count()
    for write in (lambda: write_table(silver, path), lambda: write_table(silver, path, mode="overwrite"),
                  lambda: publish.merge_new_keys(tables_dir.raw(spark, sf001), path),
                  lambda: replace_partitions(silver, path, ["icao24"])):
        with pytest.raises(StreamedTableError):
            write()
    assert spark.read.parquet(path).count() == before


def test_gold_with_only_the_null_partition_can_be_rebuilt(spark, silver):
    gold, path = summary.hourly_summary(silver), scratch_path(spark, "gold")
    publish.publish_gold(gold.filter("date IS NULL"), path)
    assert same_multiset(publish.publish_gold(gold, path), gold)


def test_days_are_filtered_in_the_scan_and_outliers_get_their_own(spark, sf001, silver):
    new = spark.createDataFrame([(1780300800,), (1780387200,), (0,), (None,)], "last_contact long")
    scan = spark.read.parquet(f"{sf001}/clean_vectors.parquet").filter(publish.on_days_of(new, "last_contact"))
    plan = scan._jdf.queryExecution().toString()
    pushed = plan[plan.rindex("PushedFilters"):]
    assert "IsNull(last_contact),And(GreaterThanOrEqual(last_contact,0)" in pushed
    days = F.floor(F.col("last_contact") / 86400)
    assert scan.count() == silver.filter(days.isNull() | days.isin(0, 20605, 20606)).count() > 0
