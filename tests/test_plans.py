"""Physical-plan properties of the event-level jobs: no cartesian products or
nested-loop joins, no Python evaluation, no single-partition exchange, and
the page filter and column pruning reach the Parquet scan."""

import pytest

from playstar.plans import behaviour, quality, reports, sketches, staging
from playstar.plans.star import StarInputs

JOBS = [
    staging.clean_log_rows,
    reports.plays_by_hour,
    reports.session_summary,
    reports.song_transitions,
    reports.daily_activity,
    reports.weekly_retention_cohorts,
    reports.skip_rate_by_song,
    behaviour.user_level_history,
    behaviour.churned_users,
    behaviour.session_page_paths,
    quality.late_and_replayed_rows,
    quality.dedupe_raw_events,
    quality.unmatched_plays,
    quality.profile_log_columns,
    sketches.approx_listeners_per_song,
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "SinglePartition")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_forbidden_operators(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for name in FORBIDDEN:
        assert name not in plan, name


def test_fact_scan_pushes_the_page_filter_and_prunes_columns(spark, sf001):
    plan = _plan(StarInputs(spark, sf001).fact())
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan
    scan = [line for line in plan.splitlines() if "log_events.parquet" in line][0]
    for unused in ("auth", "firstName", "registration", "method", "status", "itemInSession"):
        assert unused not in scan


def test_top1_per_key_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(StarInputs(spark, sf001).fact())
    assert "WindowGroupLimit" in plan and "Partial" in plan
