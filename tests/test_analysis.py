"""Analysis jobs against their reference SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from sqlcompare import assert_same_rows
from sorlens.plans import analysis as A

CASES = [
    (A.analysis_cohort, A.ANALYSIS_COHORT_SQL),
    (A.category_distribution, A.CATEGORY_DISTRIBUTION_SQL),
    (A.category_distribution_unprefixed, A.CATEGORY_DISTRIBUTION_UNPREFIXED_SQL),
    (A.top_category, A.TOP_CATEGORY_SQL),
    (A.automation_rate, A.AUTOMATION_RATE_SQL),
    (A.automation_rate_by_category, A.AUTOMATION_RATE_BY_CATEGORY_SQL),
    (A.visibility_distribution, A.VISIBILITY_DISTRIBUTION_SQL),
    (A.other_visibility_share, A.OTHER_VISIBILITY_SHARE_SQL),
    (A.monthly_intensity, A.MONTHLY_INTENSITY_SQL),
    (A.monthly_automation_rate, A.MONTHLY_AUTOMATION_RATE_SQL),
    (A.intensity_deviation, A.INTENSITY_DEVIATION_SQL),
    (A.automation_deviation, A.AUTOMATION_DEVIATION_SQL),
    (A.election_deviation_summary, A.ELECTION_DEVIATION_SUMMARY_SQL),
    (A.audience_coverage, A.AUDIENCE_COVERAGE_SQL),
    (A.api_version_distribution, A.API_VERSION_DISTRIBUTION_SQL),
    (A.date_coverage, A.DATE_COVERAGE_SQL),
    (A.platform_row_counts, A.PLATFORM_ROW_COUNTS_SQL),
    (A.monthly_row_counts, A.MONTHLY_ROW_COUNTS_SQL),
    (A.category_version_counts, A.CATEGORY_VERSION_COUNTS_SQL),
    (A.monthly_category_distribution, A.MONTHLY_CATEGORY_DISTRIBUTION_SQL),
    (A.detection_decision_crosstab, A.DETECTION_DECISION_CROSSTAB_SQL),
    (A.category_automation_deviation, A.CATEGORY_AUTOMATION_DEVIATION_SQL),
    (A.monthly_other_visibility_share, A.MONTHLY_OTHER_VISIBILITY_SHARE_SQL),
    (A.granularity_deviation, A.GRANULARITY_DEVIATION_SQL),
    (A.election_granularity_summary, A.ELECTION_GRANULARITY_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, small_root, job, sql):
    assert assert_same_rows(job(spark, small_root), small_root, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_root, job, sql):
    assert_same_rows(job(spark, odd_root), odd_root, sql)


def test_category_shares_sum_to_100(spark, small_root):
    rows = A.category_distribution(spark, small_root).groupBy("platform_name").sum("pct").collect()
    assert rows and all(abs(r[1] - 100.0) < 1e-9 for r in rows)


def test_presented_by_platform_then_count(spark, small_root):
    rows = [(r.platform_name, -r["count"]) for r in A.category_distribution(spark, small_root).collect()]
    assert rows == sorted(rows)


@pytest.mark.parametrize("job,keys", [(A.monthly_category_distribution, ("platform_name", "month")), (A.detection_decision_crosstab, ("platform_name",))])
def test_added_shares_sum_to_100(spark, small_root, job, keys):
    rows = job(spark, small_root).groupBy(*keys).sum("pct").collect()
    assert rows and all(abs(r[-1] - 100.0) < 1e-9 for r in rows)


def test_category_deviations_cover_platform_deviation_categories(spark, small_root):
    per_category = {(r.platform_name, r.category) for r in A.category_automation_deviation(spark, small_root).collect()}
    platforms = {r.platform_name for r in A.automation_deviation(spark, small_root).collect()}
    assert per_category and {p for p, _ in per_category} <= platforms


def test_election_summary_reads_decisions_once(spark, small_root):
    plan = A.election_deviation_summary(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("decisions.parquet") == 1
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_monthly_other_share_adds_up_to_the_whole(spark, small_root):
    monthly = A.monthly_other_visibility_share(spark, small_root).groupBy("platform_name").sum("count").collect()
    whole = {r.platform_name: r["count"] for r in A.other_visibility_share(spark, small_root).collect()}
    assert monthly and {r[0]: r[1] for r in monthly} == whole


def test_granularity_summary_reads_decisions_once(spark, small_root):
    plan = A.election_granularity_summary(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("decisions.parquet") == 1
