"""Physical-plan properties the jobs rely on at scale: pruned scans, few shuffles, no Python rows."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from contrail.plans import reports


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def exchanges(text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", text, flags=re.M))


def scans(text: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", text)


def test_hourly_summary_reads_five_columns_and_shuffles_once(spark, sf001):
    text = plan_text(reports.hourly_summary_nan_safe_job(spark, sf001))
    assert [len(s.split(",")) for s in scans(text)] == [5]
    assert exchanges(text) == 1
    assert "HashAggregate" in text and "Expand" not in text


def test_cleaning_pushes_rules_into_the_scan(spark, sf001):
    text = plan_text(reports.clean_batch_job(spark, sf001))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", text)
    assert pushed and all(f"IsNotNull({c})" in pushed[0] for c in ["icao24", "time_position", "latitude"])
    assert "GreaterThanOrEqual(latitude,-90.0)" in pushed[0]
    assert exchanges(text) == 1


def test_flight_segments_never_shuffle_reports(spark, sf001):
    text = plan_text(reports.flight_segments_job(spark, sf001))
    assert len(scans(text)) == 1
    assert "Window" in text and exchanges(text) <= 2


@pytest.mark.parametrize("job", [reports.track_distance_job, reports.phase_transitions_job,
                                 reports.implied_speed_outliers_job, reports.resample_tracks_job,
                                 reports.callsign_history_job, reports.flight_phase_durations_job])
def test_sequence_operators_partition_reports_by_aircraft_and_bucket(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert re.search(r"hashpartitioning\(icao24#\d+, _bucket#\d+L?, \d+\)", text)


@pytest.mark.parametrize("job", [reports.hourly_summary_nan_safe_job, reports.clean_batch_job,
                                 reports.decode_snapshots_job, reports.track_distance_job,
                                 reports.proximity_pairs_job, reports.duplicate_audit_job,
                                 reports.anomaly_scores_job])
def test_hot_paths_stay_in_the_jvm(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_proximity_pairs_is_an_equi_join(spark, sf001):
    text = plan_text(reports.proximity_pairs_job(spark, sf001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
