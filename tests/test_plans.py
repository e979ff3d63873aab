"""Physical plans: no row-at-a-time Python, filters and columns pushed into the scans."""

from __future__ import annotations

import pytest

from tessera.plans import articles as A
from tessera.plans import energy as E
from tessera.plans import football as FB
from tessera.plans import sales as S

from .conftest import data_dir

JOBS = [S.top_publisher_yearly_sales_job, S.top_publishers_per_year_job, S.sales_rollup_publisher_console_year_job,
        FB.top_scorers_per_league_job, FB.league_standings_job, FB.possession_sequences_job,
        FB.tag_pair_counts_job, A.top_article_words_job, A.word_document_frequency_job,
        E.rolling_hour_power_job, E.ev_charging_sessions_job, E.daily_peak_demand_job]


def _plan(df) -> str:
    """The final physical plan, after adaptive execution has run the query."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(FB.goal_time_buckets_job(spark, data_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "startPosition" not in scan and "homeTeam" not in scan
    plan = _plan(A.top_article_words_job(spark, data_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "contributor" not in scan and "comment" not in scan


def test_partial_aggregation_before_shuffle(spark):
    plan = _plan(S.publisher_region_totals_job(spark, data_dir("sf0.001")))
    assert "partial_sum" in plan


def test_only_bounded_broadcast_is_hinted(spark):
    df = S.top_publisher_yearly_sales_job(spark, data_dir("sf0.001"))
    logical = df._jdf.queryExecution().analyzed().toString()
    assert logical.count("broadcast") <= 1


@pytest.mark.parametrize("job", [S.top_publisher_yearly_sales_job, FB.match_scores_job, E.missing_minute_gaps_job],
                         ids=lambda j: j.__name__)
def test_large_table_is_read_once(spark, job):
    assert scans(job(spark, data_dir("sf0.001"))) == 1


@pytest.mark.parametrize("job", [E.ev_charging_sessions, E.rolling_hour_power], ids=lambda j: j.__name__)
def test_minutes_are_read_once(spark, job):
    assert scans(job(E.load_readings(spark, data_dir("sf0.001")))) == 1


def scans(df) -> int:
    return df._jdf.queryExecution().sparkPlan().toString().count("FileScan")
