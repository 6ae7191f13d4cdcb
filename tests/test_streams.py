"""Streaming scenarios: micro-batches arriving as files, restarts, watermarks, rate limits, progress."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from contrail.operators import tracks
from contrail.schemas import CLEAN, STATE_VECTOR
from contrail.sources.tables import read_table
from contrail.streaming import jobs, runner, sessions
from contrail.workspace import scratch_path


def _report(icao, t):
    return (icao, "CS      ", "Valdoria", t, t, 20.0, 10.0, 1000.0, False, 200.0, 0.0, 0.0, None, 1000.0,
            "7700" if icao == "a00000" else "1000", False, 0)


def _land(spark, folder, reports):
    # Made-up raw reports landed as one file, standing for one arrival.
    spark.createDataFrame(reports, STATE_VECTOR).coalesce(1).write.mode("append").parquet(folder)


A, B, C, D, E = "a00000", "b00000", "c00000", "d00000", "e00000"
BATCHES = [[(A, 10000), (A, 10000)], [(A, 10000), (B, 20000)], [(C, 20001)], [(D, 10001), (A, 10000)]]


def _run(spark, landing, silver, checkpoint, **kw):
    q = jobs.clean_stream(spark, landing, silver, checkpoint, max_files=1, available_now=True, **kw)
    return runner.run_until_drained(q)


@pytest.mark.parametrize("watermark, expected", [
    (None, {(A, 10000), (B, 20000), (C, 20001), (D, 10001), (E, 5)}),
    ("10 minutes", {(A, 10000), (B, 20000), (C, 20001)}),
])
def test_clean_stream_batches_and_restart(spark, watermark, expected):
    landing, silver, cp = (scratch_path(spark, n) for n in ("landing", "silver", "cp"))
    progress = []
    for batch in BATCHES:
        _land(spark, landing, [_report(i, t) for i, t in batch])
    progress += _run(spark, landing, silver, cp, watermark=watermark)
    _land(spark, landing, [_report(A, 10000), _report(E, 5)])
    progress += _run(spark, landing, silver, cp, watermark=watermark)
    out = read_table(spark, silver, CLEAN).collect()
    assert {(r.icao24, r.time_position) for r in out} == expected
    assert len(out) == len(expected)
    assert [p["numInputRows"] for p in progress if p["numInputRows"]] == [2, 2, 1, 2, 2]
    arrived = {}
    for n, batch in enumerate([*BATCHES, [(A, 10000), (E, 5)]]):
        for key in batch:
            arrived.setdefault(key, n)
    # Rows of one micro-batch share one stamp, and each micro-batch has its own.
    pairs = {(arrived[r.icao24, r.time_position], r.ingestion_timestamp) for r in out}
    assert len(pairs) == len({n for n, _ in pairs}) == len({stamp for _, stamp in pairs}) > 1


def test_rate_limit_changes_batches_not_rows(spark):
    landing = scratch_path(spark, "landing")
    for batch in BATCHES:
        _land(spark, landing, [_report(i, t) for i, t in batch])
    limited, cp1 = scratch_path(spark, "silver"), scratch_path(spark, "cp")
    free, cp2 = scratch_path(spark, "silver"), scratch_path(spark, "cp")
    p1 = runner.run_until_drained(jobs.clean_stream(spark, landing, limited, cp1, max_bytes=1, available_now=True))
    runner.run_until_drained(jobs.clean_stream(spark, landing, free, cp2, available_now=True))
    assert len([p for p in p1 if p["numInputRows"]]) == len(BATCHES)
    keys = lambda p: sorted((r.icao24, r.time_position) for r in read_table(spark, p, CLEAN).collect())
    assert keys(limited) == keys(free)


def test_small_batches_keep_state_in_few_partitions(spark):
    # Each batch reports on every state partition to the driver, so many of them must not meet small batches.
    landing, few, many = (scratch_path(spark, n) for n in ("landing", "cp", "cp"))
    _land(spark, landing, [_report(A, 10000)])
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        for checkpoint, max_bytes in ((few, 10_000_000), (many, None)):
            runner.run_until_drained(jobs.clean_stream(spark, landing, scratch_path(spark, "silver"), checkpoint,
                                                       max_bytes=max_bytes, available_now=True))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    partitions = lambda checkpoint: sum(p.name.isdigit() for p in Path(checkpoint, "state", "0").iterdir())
    assert (partitions(few), partitions(many)) == (16, 40)


def test_progress_table_counts_every_row_once(spark):
    landing, silver, cp = (scratch_path(spark, n) for n in ("landing", "silver", "cp"))
    for batch in BATCHES:
        _land(spark, landing, [_report(i, t) for i, t in batch])
    progress = _run(spark, landing, silver, cp)
    table = runner.progress_table(spark, progress).collect()
    assert [r.batch_id for r in table] == list(range(len(table)))
    assert sum(r.num_input_rows for r in table) == 7 and len({r.query_id for r in table}) == 1
    assert all(r.is_idle == (r.num_input_rows == 0) for r in table)


def test_emergency_alert_once_per_pair_across_restart(spark):
    landing, alerts, cp = (scratch_path(spark, n) for n in ("landing", "alerts", "cp"))
    stamp = dt.datetime(2026, 6, 1)
    for t in (100, 200):
        # Made-up silver rows: the same aircraft squawking 7700 in two arrivals.
        rows = [(*_report(A, t), stamp)]
        spark.createDataFrame(rows, CLEAN).coalesce(1).write.mode("append").parquet(landing)
        runner.run_until_drained(jobs.alerts_stream(spark, landing, alerts, cp, available_now=True))
    out = spark.read.parquet(alerts).collect()
    assert [(r.icao24, r.squawk, r.time_position) for r in out] == [(A, "7700", 100)]


def test_late_report_merges_sessions_across_batches(spark):
    landing, table, cp = (scratch_path(spark, n) for n in ("landing", "sessions", "cp"))
    stamp = dt.datetime(2026, 6, 1)
    # Made-up silver rows: two sessions of one aircraft, then a late report bridging them.
    for times in ([1780272000, 1780273000], [1780272500]):
        rows = [(*_report(B, t), stamp) for t in times]
        spark.createDataFrame(rows, CLEAN).coalesce(1).write.mode("append").parquet(landing)
        runner.run_until_drained(jobs.sessions_stream(spark, landing, table, cp, max_files=1, available_now=True))
        got = [(r.session_start, r.session_end, r.reports) for r in jobs.read_sessions(spark, table).collect()]
        if len(times) == 2:
            assert len(got) == 2
    start = dt.datetime(2026, 6, 1, 0, 0, 0)
    assert got == [(start, start + dt.timedelta(seconds=1000 + 900), 3)]


def test_watermarked_sessions_are_appended_once_closed(spark):
    landing, table, cp = (scratch_path(spark, n) for n in ("landing", "sessions", "cp"))
    stamp = dt.datetime(2026, 6, 1)
    # Made-up silver rows: one short session, then a much later report that closes it.
    for times in ([1780272000, 1780272100], [1780290000]):
        rows = [(*_report(B, t), stamp) for t in times]
        spark.createDataFrame(rows, CLEAN).coalesce(1).write.mode("append").parquet(landing)
        runner.run_until_drained(jobs.sessions_stream(spark, landing, table, cp, max_files=1,
                                                      available_now=True, watermark="1 hour"))
    got = [(r.session_start, r.reports) for r in jobs.read_sessions(spark, table, watermarked=True).collect()]
    assert (dt.datetime(2026, 6, 1, 0, 0, 0), 2) in got


def test_listener_keeps_every_batch_beyond_recent_progress(spark):
    landing, silver, cp = (scratch_path(spark, n) for n in ("landing", "silver", "cp"))
    for k in range(6):
        _land(spark, landing, [_report(f"f{k:05d}", 30000 + k)])
    recorder = runner.LifecycleRecorder()
    spark.streams.addListener(recorder)
    old = spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        q = jobs.clean_stream(spark, landing, silver, cp, max_files=1, available_now=True)
        recent = runner.run_until_drained(q)
        recorded = recorder.progress_of(q)
    finally:
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", old)
        spark.streams.removeListener(recorder)
    assert len(recent) <= 2
    table = runner.progress_table(spark, recorded).collect()
    assert [r.batch_id for r in table] == list(range(len(table))) and sum(r.num_input_rows for r in table) == 6
    assert ("started", str(q.id)) in recorder.events and ("terminated", str(q.id)) in recorder.events


def test_drained_jobs_stream_a_table_stored_as_a_folder(spark, sf001):
    from contrail.plans import streams as stream_jobs
    from contrail.plans import tables_dir
    folder = scratch_path(spark, "tables")
    # The silver table copied into a folder-of-parts layout.
    tables_dir.silver(spark, sf001).repartition(3).write.parquet(f"{folder}/clean_vectors.parquet")
    assert stream_jobs.stream_location(spark, folder, "clean_vectors") == (f"{folder}/clean_vectors.parquet", None)
    assert stream_jobs.stream_location(spark, sf001, "clean_vectors") == (sf001, "clean_vectors.parquet")
    alerts = stream_jobs.stream_emergency_alerts_job(spark, folder)
    assert alerts.count() == stream_jobs.stream_emergency_alerts_job(spark, sf001).count()


def test_ingest_log_stream_records_every_poll_once(spark, odd):
    from contrail.plans import streams as stream_jobs
    folder, glob = stream_jobs.stream_location(spark, odd, "polls")
    log, cp = scratch_path(spark, "log"), scratch_path(spark, "cp")
    runner.run_until_drained(jobs.ingest_log_stream(spark, folder, log, cp, file_glob=glob, available_now=True))
    runner.run_until_drained(jobs.ingest_log_stream(spark, folder, log, cp, file_glob=glob, available_now=True))
    rows = spark.read.parquet(log)
    landed = spark.read.parquet(f"{odd}/polls.parquet")
    assert rows.count() == rows.select("poll_id").distinct().count() == landed.count()
    raw, cp2 = scratch_path(spark, "raw"), scratch_path(spark, "cp")
    runner.run_until_drained(jobs.ingest_stream(spark, folder, raw, cp2, file_glob=glob, available_now=True))
    assert rows.agg({"rows_written": "sum"}).first()[0] == spark.read.parquet(raw).count()


def test_end_to_end_counts_what_a_batch_rebuild_counts(spark, sf001):
    from contrail.operators import clean, summary
    from contrail.plans import streams as stream_jobs
    from contrail.plans import tables_dir
    from contrail.sources import polls
    kept = clean.deduplicate(clean.validate(polls.decode(tables_dir.polls(spark, sf001), with_position=False)))
    # Sums of doubles may differ in the last digits with the order of rows.
    rounded = lambda gold: sorted(tuple(f"{v:.9g}" if isinstance(v, float) else str(v) for v in r) for r in gold.collect())
    streamed, rebuilt = rounded(stream_jobs.end_to_end_job(spark, sf001)), rounded(summary.hourly_summary(kept))
    assert streamed == rebuilt and rebuilt


def test_change_logs_are_cut_down_to_one_row_per_key(spark, monkeypatch):
    monkeypatch.setattr(runner, "COMPACT_EVERY", 2)
    landing, table, cp = (scratch_path(spark, n) for n in ("landing", "positions", "cp"))
    for k in range(5):
        spark.createDataFrame([(*_report(a, 100 + k), dt.datetime(2026, 6, 1)) for a in ("aaaaaa", "bbbbbb")], CLEAN).coalesce(1).write.mode("append").parquet(landing)
        runner.run_until_drained(jobs.positions_stream(spark, landing, table, cp, available_now=True))
        assert {(r.icao24, r.time_position) for r in runner.read_upserted(spark, table, jobs.AIRCRAFT_KEY).collect()} == {
            ("aaaaaa", 100 + k), ("bbbbbb", 100 + k)}
    assert spark.read.parquet(table).count() == 4


def test_sessions_beyond_the_year_9999_equal_flights(spark):
    times = [400_000_000_000, 400_000_000_899, 400_000_001_798, 5, 904]
    silver = spark.createDataFrame([(*_report("aaaaaa", t), dt.datetime(2026, 6, 1)) for t in times], CLEAN)
    found = sessions.current_sessions(sessions.session_buckets(silver)).selectExpr("unix_seconds(session_start) AS s", "unix_seconds(session_end) AS e", "reports")
    flights = {(f.flight_start, f.flight_end + 900, f.reports) for f in tracks.flight_segments(silver).collect()}
    assert set(map(tuple, found.collect())) == flights == {(5, 1804, 2), (400_000_000_000, 400_000_002_698, 3)}


def test_streams_trigger_every_ten_seconds_unless_told():
    assert runner.DEFAULT_TRIGGER == "10 seconds"
