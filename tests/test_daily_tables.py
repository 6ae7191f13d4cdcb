"""Tables that several writers share and that are revised in place, also when a job fails half way."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import rows_of, same_multiset
from contrail.operators import clean, summary
from contrail.plans import erasure, publish, tables_dir
from contrail.schemas import CLEAN, HOURLY, REPORT_KEY, STATE_VECTOR, STATE_VECTOR_COLUMNS
from contrail.sources import daily, tables
from contrail.streaming import jobs, runner
from contrail.workspace import scratch_path

DAY = dt.date(2026, 6, 3)


@pytest.fixture(scope="module")
def raw(spark, smoke):
    return tables_dir.raw(spark, smoke).cache()


@pytest.fixture(scope="module")
def silver(spark, smoke):
    return tables_dir.silver(spark, smoke).cache()


def read(spark, path, schema=CLEAN):
    return daily.read_days(spark, path, schema).drop(daily.DAY)


def stored(spark, rows):
    path = scratch_path(spark, "days")
    daily.append_days(rows, path)
    return path


def data_files(spark, path):
    return len(spark.read.parquet(path).inputFiles())


class Stopped(Exception):
    """A job that dies, made up for the test."""


@pytest.fixture
def stop_at(monkeypatch):
    """Let the given number of renames succeed, then fail all others until the function is called with None."""
    rename = tables._rename

    def stop(after):
        left = [after]

        def limited(*args):
            if left[0] == 0:
                raise Stopped
            left[0] -= 1
            rename(*args)

        monkeypatch.setattr(tables, "_rename", rename if after is None else limited)

    return stop


def test_batch_jobs_and_a_stream_fill_one_table(spark, raw):
    path, landing, checkpoint = (scratch_path(spark, name) for name in ("silver", "landing", "checkpoint"))
    parts = [raw.where(F.pmod(F.xxhash64(*STATE_VECTOR_COLUMNS), F.lit(4)) == i) for i in range(4)]

    def stream(part):
        part.write.mode("append").parquet(landing)
        runner.run_until_drained(jobs.shared_clean_stream(spark, landing, path, checkpoint, available_now=True))

    for part, add in zip(parts, (lambda p: daily.merge_reports(p, path), stream) * 2):
        before = rows_of(read(spark, path)) if tables.stored_schema(spark, path) else []
        add(part)
        after = rows_of(read(spark, path))
        assert set(before) <= set(after) and len(after) > len(before)
    assert rows_of(read(spark, path), REPORT_KEY) == rows_of(clean.clean(raw), REPORT_KEY)
    assert read(spark, path).select("ingestion_timestamp").distinct().count() == 4
    # A key's row is a passing one of the earliest part that has the key.
    earliest, seen = set(), set()
    for part in parts:
        rows = rows_of(clean.validate(part), [*REPORT_KEY, *STATE_VECTOR_COLUMNS])
        earliest |= {r for r in rows if r[:3] not in seen}
        seen |= {r[:3] for r in rows}
    assert set(rows_of(read(spark, path), [*REPORT_KEY, *STATE_VECTOR_COLUMNS])) <= earliest


def test_a_replayed_batch_adds_nothing(spark, raw):
    path = scratch_path(spark, "silver")
    for _ in range(2):
        daily.merge_reports(raw, path, at=dt.datetime(2026, 7, 1))
        assert read(spark, path).count() == clean.clean(raw).count()


@pytest.mark.parametrize("day", [DAY, dt.date(2031, 1, 1)])
def test_backfill_replaces_one_day(spark, raw, silver, day):
    path = stored(spark, silver)
    on_day = F.coalesce(F.floor(F.col("time_position") / 86400) == (day - dt.date(1970, 1, 1)).days, F.lit(False))
    expected = clean.clean(raw.where(on_day), dt.datetime(2026, 7, 1)).unionByName(silver.where(~on_day))
    for _ in range(2):
        daily.backfill_day(raw, path, day, at=dt.datetime(2026, 7, 1))
        assert same_multiset(read(spark, path), expected)
    daily.backfill_day(raw.limit(0), path, day)
    assert same_multiset(read(spark, path), silver.where(~on_day))


def test_a_backfill_that_fails_leaves_the_day_whole(spark, raw, silver, stop_at):
    path = stored(spark, silver)
    failing = raw.withColumn("callsign", F.when(F.col("latitude") > 0, F.raise_error(F.lit("stop"))).otherwise("x"))
    with pytest.raises(Exception, match="stop"):
        daily.backfill_day(failing, path, DAY)
    assert same_multiset(read(spark, path), silver)
    dated = lambda rows, on=True: daily.by_day(rows).where((F.col(daily.DAY) == DAY) == on).drop(daily.DAY)
    for run, renames in enumerate((0, 1, 1)):  # the last run finds the old version waiting and has one rename less to do
        stop_at(renames)
        with pytest.raises(Stopped):
            daily.backfill_day(raw, path, DAY, at=dt.datetime(2026, 7, 1 + run))
        stop_at(None)
        new = clean.clean(dated(raw), dt.datetime(2026, 7, 1 + run)).unionByName(dated(silver, False))
        assert same_multiset(read(spark, path), new if run == 2 else silver)
    daily.backfill_day(raw, path, DAY, at=dt.datetime(2026, 7, 3))
    assert same_multiset(read(spark, path), new)


def test_compacting_changes_no_row(spark, silver, stop_at):
    path = scratch_path(spark, "silver")
    for part in range(6):
        daily.append_days(silver.where(F.pmod(F.hash("icao24"), F.lit(6)) == part), path)
    before = data_files(spark, path)
    for renames in (0, 1, 2, 4):
        stop_at(renames)
        with pytest.raises(Stopped):
            daily.compact(spark, path)
        stop_at(None)
        assert same_multiset(read(spark, path), silver)
    daily.compact(spark, path)
    few = data_files(spark, path)
    assert same_multiset(read(spark, path), silver) and few < before / 2
    daily.compact(spark, path)
    assert data_files(spark, path) == few
    daily.append_days(silver.limit(5), path)
    assert read(spark, path).count() == silver.count() + 5


def layers(spark, raw, silver):
    gold = scratch_path(spark, "gold")
    publish.publish_gold(summary.hourly_summary(silver), gold)
    return stored(spark, raw), stored(spark, silver), gold


@pytest.mark.parametrize("renames", [None, 1, 8])
def test_erasing_an_aircraft(spark, raw, silver, stop_at, renames):
    paths = layers(spark, raw, silver)
    common = silver.groupBy("icao24").count().orderBy(F.desc("count"), "icao24").limit(2).collect()
    wanted = [f" {common[0].icao24.upper()}\n", common[1].icao24]
    kept = ~F.coalesce(F.lower(F.trim("icao24")).isin([r.icao24.lower() for r in common]), F.lit(False))
    if renames is not None:
        stop_at(renames)
        with pytest.raises(Stopped):
            erasure.erase_aircraft(spark, wanted, *paths)
        stop_at(None)
        for path, schema, rows in zip(paths, (STATE_VECTOR, CLEAN), (raw, silver)):
            assert same_multiset(read(spark, path, schema).where(kept), rows.where(kept))
        assert tables.read_table(spark, paths[2], HOURLY).count() > 0
    gold = erasure.erase_aircraft(spark, wanted, *paths)
    assert same_multiset(gold, summary.hourly_summary(silver.where(kept)))
    for path, schema, rows in zip(paths, (STATE_VECTOR, CLEAN), (raw, silver)):
        assert same_multiset(read(spark, path, schema), rows.where(kept))
        assert "icao24" not in spark.read.parquet(f"{path}/_previous").columns
    assert "total_flights" not in spark.read.parquet(f"{paths[2]}-previous").columns


def test_erasing_an_unknown_aircraft_changes_nothing(spark, raw, silver):
    paths = layers(spark, raw, silver)
    before = [data_files(spark, p) for p in paths]
    assert same_multiset(erasure.erase_aircraft(spark, ["zzzzzz"], *paths), summary.hourly_summary(silver))
    assert [data_files(spark, p) for p in paths] == before and same_multiset(read(spark, paths[0], STATE_VECTOR), raw)


def test_overwrites_keep_one_old_version_and_survive_failures(spark, silver, stop_at):
    root = scratch_path(spark, "tables")
    path = f"{root}/t"
    for n in range(1, 11):
        tables.write_table(silver.limit(n), path, mode="overwrite")
    files, new_path = tables.storage(spark, root)
    assert sorted(f.getPath().getName() for f in files.listStatus(new_path(root))) == ["t", "t-previous"]
    for renames, new, rows in ((0, 11, 10), (1, 12, 10), (1, 13, 13)):
        stop_at(renames)
        with pytest.raises(Stopped):
            tables.write_table(silver.limit(new), path, mode="overwrite")
        stop_at(None)
        assert tables.read_table(spark, path, CLEAN).count() == rows
    tables.write_table(silver.limit(3), path)
    assert tables.read_table(spark, path, CLEAN).count() == 16


def test_a_stream_into_a_batch_written_table_is_refused(spark, raw, silver):
    path, landing = scratch_path(spark, "silver"), scratch_path(spark, "landing")
    tables.write_table(silver, path)
    raw.write.parquet(landing)
    with pytest.raises(tables.BatchTableError):
        jobs.clean_stream(spark, landing, path, scratch_path(spark, "checkpoint"), available_now=True)
    assert tables.read_table(spark, path, CLEAN).count() == silver.count()


def test_the_cleaning_stream_runs_between_tables_of_another_format(spark, raw):
    path, landing, checkpoint = (scratch_path(spark, name) for name in ("silver", "landing", "checkpoint"))
    for part in (0, 1):
        raw.where(F.pmod(F.hash("time_position"), F.lit(2)) == part).write.format("orc").mode("append").save(landing)
        runner.run_until_drained(jobs.clean_stream(spark, landing, path, checkpoint, available_now=True, fmt="orc"))
    assert rows_of(tables.read_table(spark, path, CLEAN, "orc"), REPORT_KEY) == rows_of(clean.clean(raw), REPORT_KEY)
    stored_rows = set(rows_of(tables.read_table(spark, path, CLEAN, "orc"), STATE_VECTOR_COLUMNS))
    assert stored_rows <= set(rows_of(raw, STATE_VECTOR_COLUMNS))
    with pytest.raises(Exception, match="nosuchformat"):
        jobs.clean_stream(spark, landing, path, checkpoint, available_now=True, fmt="nosuchformat")


def test_archiving_moves_old_rows_once(spark, silver, stop_at):
    path, archive = stored(spark, silver), scratch_path(spark, "archive")
    noon, later = dt.datetime(2026, 6, 4, 12), dt.datetime(2026, 6, 6)
    older = lambda instant: F.col("time_position") < int(instant.replace(tzinfo=dt.timezone.utc).timestamp())
    stop_at(1)
    with pytest.raises(Stopped):
        daily.archive_before(spark, path, archive, noon)
    stop_at(None)
    assert read(spark, path).count() == silver.count()
    for instant in (noon, noon, later):
        daily.archive_before(spark, path, archive, instant)
        assert same_multiset(read(spark, archive), silver.where(older(instant)))
        assert same_multiset(read(spark, path), silver.where(~older(instant)))


def test_rejects_are_repaired_and_added_once(spark, raw):
    path = scratch_path(spark, "silver")
    good = raw.where("icao24 = '935226' AND latitude = latitude AND latitude BETWEEN -90 AND 90").limit(1)
    faulty = good.selectExpr("*", "stack(6, 1, 2, 3, 4, 5, 6) AS n").withColumns({
        "time_position": F.lit(1_780_300_800) + F.col("n"),
        "icao24": F.when(F.col("n") == 1, " \tABCDEF\n").when(F.col("n") == 5, "abc def").otherwise("abcdef"),
        "longitude": F.when(F.col("n") == 2, 190.5).when(F.col("n") == 6, float("inf")).otherwise(10.0),
        "baro_altitude": F.when(F.col("n") == 3, -5.0).otherwise(7.0)}).drop("n")
    daily.merge_reports(raw.unionByName(faulty), path)
    before = rows_of(read(spark, path))
    added = daily.recover_rejects(raw.unionByName(faulty), path)
    mine = {r.time_position - 1_780_300_800: (r.icao24, r.longitude, r.baro_altitude) for r in added.where("lower(icao24) = 'abcdef'").collect()}
    assert mine == {1: ("ABCDEF", 10.0, 7.0), 2: ("abcdef", -169.5, 7.0), 3: ("abcdef", 10.0, None)}
    after = rows_of(read(spark, path))
    assert set(before) < set(after) and len(after) == len(before) + added.count()
    assert clean.validate(added).count() == added.count() == added.select(*REPORT_KEY).distinct().count()
    assert daily.recover_rejects(raw.unionByName(faulty), path).count() == 0
