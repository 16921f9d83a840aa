"""Jobs that compare platforms: category shifts, decision grounds, delays, full-year intensity and one report.

Each job is followed by its reference SQL for DuckDB over the same tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sorlens import defaults
from sorlens.functions import in_window, scope_covers
from sorlens.operators import comparison, intensity, prepare, shares
from sorlens.plans.analysis import COHORT_SQL, MONTHLY_INTENSITY_SQL, PLATFORM_SQL, V1_ROWS_SQL
from sorlens.plans.analysis import AUTOMATION_RATE_SQL, OTHER_VISIBILITY_SHARE_SQL, TOP_CATEGORY_SQL
from sorlens.plans.labels import CLUSTER_BREAKDOWN_SQL
from sorlens.sources import sinks
from sorlens.sources.dumps import audience_table
from sorlens.sources.tables import (
    AUDIENCE, AUDIENCE_SECOND_HALF, DECISIONS, RAW_ROWS, TAXONOMY, available_inputs, empty_table, read_platform_inputs,
    read_table,
)


def category_share_deviation(spark: SparkSession, root: str) -> DataFrame:
    """Which categories gained or lost share from January to the February election month."""
    cohort = prepare.analysis_cohort(read_table(spark, root, DECISIONS))
    return comparison.category_share_deviation(cohort).orderBy("platform_name", "category")


CATEGORY_SHARE_DEVIATION_SQL = f"""
WITH c AS (
  SELECT platform_name, category, count_if(strftime(application_date, '%Y-%m') = '2025-01') AS j,
         count_if(strftime(application_date, '%Y-%m') = '2025-02') AS f
  FROM ({COHORT_SQL}) WHERE strftime(application_date, '%Y-%m') IN ('2025-01', '2025-02') GROUP BY ALL
), t AS (SELECT platform_name, sum(j) AS jt, sum(f) AS ft FROM c GROUP BY platform_name HAVING sum(j) > 0 AND sum(f) > 0),
r AS (SELECT platform_name, category, j / jt * 100 AS jan_rate, f / ft * 100 AS feb_rate FROM c JOIN t USING (platform_name))
SELECT *, feb_rate - jan_rate AS point_change, (feb_rate - jan_rate) / nullif(jan_rate, 0) * 100 AS pct_deviation FROM r
"""


def civic_discourse_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Share of election-related decisions day by day around the election, per platform."""
    cohort = prepare.analysis_cohort(read_table(spark, root, DECISIONS))
    return comparison.civic_discourse_timeline(cohort).orderBy("platform_name", "day")


CIVIC_DISCOURSE_TIMELINE_SQL = f"""
WITH c AS (SELECT platform_name, CAST(application_date AS DATE) AS day,
                  category = 'STATEMENT_CATEGORY_NEGATIVE_EFFECTS_ON_CIVIC_DISCOURSE_OR_ELECTIONS' AS civic
           FROM ({COHORT_SQL})),
p AS (SELECT platform_name, count_if(civic AND day BETWEEN DATE '2025-01-01' AND DATE '2025-01-31')
             / nullif(count_if(day BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'), 0) * 100 AS january_pct
      FROM c GROUP BY platform_name),
d AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-06-30', INTERVAL 1 DAY)) AS DATE) AS day),
n AS (SELECT p.platform_name, d.day, january_pct, count(c.day) AS decisions, count(*) FILTER (WHERE c.civic) AS civic_decisions
      FROM p CROSS JOIN d LEFT JOIN c ON c.platform_name = p.platform_name AND c.day = d.day GROUP BY ALL)
SELECT platform_name, day, CAST(day - DATE '2025-02-23' AS INTEGER) AS days_from_election, decisions, civic_decisions,
       civic_decisions / nullif(decisions, 0) * 100 AS civic_pct, january_pct,
       civic_decisions / nullif(decisions, 0) * 100 - january_pct AS point_change
FROM n
"""


def comparison_by_decision_ground(spark: SparkSession, root: str) -> DataFrame:
    """Like for like: platforms compared separately for illegal content and for breaches of their rules."""
    rows = read_table(spark, root, RAW_ROWS).where(scope_covers() & in_window())
    first_version = rows.where(F.to_date("application_date") < F.lit(defaults.VERSION_CUTOFF))
    return comparison.comparison_by_decision_ground(first_version).orderBy("platform_name", F.asc_nulls_first("decision_ground"))


COMPARISON_BY_DECISION_GROUND_SQL = f"""
WITH c AS (
  SELECT {PLATFORM_SQL} AS platform_name, decision_ground, count(*) AS decisions,
         count_if(automated_decision = 'AUTOMATED_DECISION_FULLY') / count(*) * 100 AS automated_pct,
         count_if(contains(decision_visibility, 'DECISION_VISIBILITY_OTHER')) / nullif(count(decision_visibility), 0) * 100
           AS other_visibility_pct,
         count(decision_account) / count(*) * 100 AS account_pct
  FROM dump_rows
  WHERE contains(territorial_scope, 'DE') AND CAST(application_date AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
  GROUP BY ALL
)
SELECT platform_name, decision_ground, decisions, decisions / sum(decisions) OVER (PARTITION BY platform_name) * 100 AS ground_pct,
       automated_pct, other_visibility_pct, account_pct
FROM c
"""


def reporting_delay(spark: SparkSession, root: str) -> DataFrame:
    """How late platforms submit their decisions, to judge whether a month's counts are complete."""
    rows = read_table(spark, root, RAW_ROWS).where(scope_covers() & in_window())
    return comparison.reporting_delay(rows).orderBy("platform_name", "month")


REPORTING_DELAY_SQL = f"""
WITH r AS (
  SELECT {PLATFORM_SQL} AS platform_name, strftime(application_date, '%Y-%m') AS month,
         CAST(created_at AS DATE) - CAST(application_date AS DATE) AS delay,
         date_trunc('month', created_at) > date_trunc('month', application_date) AS later
  FROM dump_rows
  WHERE contains(territorial_scope, 'DE') AND CAST(application_date AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
)
SELECT platform_name, month, count(*) AS decisions, count(*) - count(delay) AS no_submission_time,
       CAST(quantile_disc(delay, 0.5) AS INTEGER) AS median_delay, CAST(quantile_disc(delay, 0.95) AS INTEGER) AS p95_delay,
       CAST(max(delay) AS INTEGER) AS max_delay, count(*) FILTER (WHERE later) / nullif(count(delay), 0) * 100 AS later_month_pct
FROM r GROUP BY ALL
"""


def full_year_intensity(
    spark: SparkSession,
    root: str,
    first_half: Mapping[str, Mapping[str, int]] | None = None,
    second_half: Mapping[str, Mapping[str, int]] | None = None,
) -> DataFrame:
    """Decisions per million monthly active recipients for every month of 2025.

    Audience figures come from the two half-year tables, or from mappings
    ``{platform: {"YYYY-MM": figure}}`` given in their place.
    """
    first = read_table(spark, root, AUDIENCE) if first_half is None else audience_table(spark, first_half)
    second = read_table(spark, root, AUDIENCE_SECOND_HALF) if second_half is None else audience_table(spark, second_half)
    rows = prepare.normalize_platform(read_table(spark, root, DECISIONS)).where(in_window())
    return intensity.monthly_intensity(rows, intensity.join_halves(first, second)).orderBy("platform_name", "month")


FULL_YEAR_INTENSITY_SQL = f"""
WITH c AS (SELECT {PLATFORM_SQL} AS platform_name, strftime(application_date, '%Y-%m') AS month, count(*) AS raw_count
           FROM decisions WHERE year(application_date) = 2025 GROUP BY ALL),
a AS (SELECT DISTINCT platform_name, month, amar FROM audience WHERE month <= '2025-06'
      UNION ALL SELECT DISTINCT platform_name, month, amar FROM audience_h2 WHERE month >= '2025-07')
SELECT c.platform_name, c.month, raw_count, amar, round_even(raw_count / nullif(amar, 0) * 1000000, 2) AS intensity_rate
FROM c JOIN a ON c.platform_name = a.platform_name AND c.month = a.month
"""


def schema_transition_report(spark: SparkSession, root: str) -> DataFrame:
    """How each platform's reports shifted between harmonized clusters when the second schema version came."""
    report = comparison.schema_transition(read_table(spark, root, DECISIONS), read_table(spark, root, TAXONOMY))
    return report.orderBy("platform_name", F.asc_nulls_last("super_cluster"))


SCHEMA_TRANSITION_REPORT_SQL = f"""
WITH c AS (SELECT platform_name, super_cluster, coalesce(sum(total_records) FILTER (WHERE api_version = 'v1'), 0) AS a,
                  coalesce(sum(total_records) FILTER (WHERE api_version = 'v2'), 0) AS b
           FROM ({CLUSTER_BREAKDOWN_SQL}) WHERE api_version IN ('v1', 'v2') GROUP BY ALL),
t AS (SELECT *, sum(a) OVER p AS all_a, sum(b) OVER p AS all_b,
             row_number() OVER (PARTITION BY platform_name ORDER BY a DESC, super_cluster NULLS LAST) AS ar,
             row_number() OVER (PARTITION BY platform_name ORDER BY b DESC, super_cluster NULLS LAST) AS br
      FROM c WINDOW p AS (PARTITION BY platform_name))
SELECT platform_name, super_cluster, CAST(a AS BIGINT) AS v1_records, CAST(b AS BIGINT) AS v2_records, a / all_a * 100 AS v1_pct, b / all_b * 100 AS v2_pct,
       b / all_b * 100 - a / all_a * 100 AS point_change, CASE WHEN a > 0 THEN ar END AS v1_rank, CASE WHEN b > 0 THEN br END AS v2_rank
FROM t WHERE all_a > 0 AND all_b > 0
"""


def automation_at_equal_category_mix(spark: SparkSession, root: str) -> DataFrame:
    """How automated platforms are, and would be if all moderated the same mix of categories."""
    return comparison.automation_at_equal_mix(prepare.analysis_cohort(read_table(spark, root, DECISIONS))).orderBy("platform_name")


AUTOMATION_AT_EQUAL_CATEGORY_MIX_SQL = f"""
WITH c AS (SELECT platform_name, category, count(*) AS n, count_if(automated_decision = 'AUTOMATED_DECISION_FULLY') AS f FROM ({COHORT_SQL}) GROUP BY ALL),
s AS (SELECT *, n / sum(n) OVER (PARTITION BY platform_name) AS share FROM c),
w AS (SELECT category, sum(share) / (SELECT count(DISTINCT platform_name) FROM c) AS weight FROM s GROUP BY category)
SELECT platform_name, CAST(sum(n) AS BIGINT) AS cohort_rows, sum(f) / sum(n) * 100 AS crude_pct,
       sum(f / n * 100 * weight) / sum(weight) AS standardized_pct, sum(weight) * 100 AS covered_pct
FROM c JOIN w USING (category) GROUP BY platform_name
"""


def volume_by_territorial_reach(spark: SparkSession, root: str) -> DataFrame:
    """Decision volumes of platforms that report once for many countries and of those that report for each."""
    return comparison.volume_by_reach(read_table(spark, root, DECISIONS)).orderBy("platform_name")


VOLUME_BY_TERRITORIAL_REACH_SQL = f"""
WITH r AS (SELECT {PLATFORM_SQL} AS platform_name,
                  list_distinct(list_filter(string_split(regexp_replace(territorial_scope, '[\\[\\]" ]', '', 'g'), ','), lambda x: x <> '')) AS countries
           FROM decisions),
k AS (SELECT platform_name, len(countries) AS k FROM r WHERE list_contains(countries, 'DE'))
SELECT platform_name, count(*) AS decisions, count_if(k = 1) / count(*) * 100 AS germany_only_pct, avg(k) AS mean_countries,
       CAST(sum(k) AS BIGINT) AS country_decisions, sum(1 / k) AS germany_share
FROM k GROUP BY platform_name
"""


def response_by_source(spark: SparkSession, root: str) -> DataFrame:
    """What prompted decisions, and how automated and how fast the response was."""
    rows = read_table(spark, root, RAW_ROWS).where(scope_covers() & in_window())
    return comparison.response_by_source(rows).orderBy("platform_name", F.asc_nulls_first("source_type"))


RESPONSE_BY_SOURCE_SQL = f"""
WITH r AS (SELECT {PLATFORM_SQL} AS platform_name, source_type, automated_decision = 'AUTOMATED_DECISION_FULLY' AS fully,
                  CAST(application_date AS DATE) - CAST(content_date AS DATE) AS age
           FROM dump_rows WHERE contains(territorial_scope, 'DE') AND year(application_date) = 2025)
SELECT platform_name, source_type, count(*) AS decisions, count(*) / sum(count(*)) OVER (PARTITION BY platform_name) * 100 AS source_pct,
       count_if(fully) / count(*) * 100 AS automated_pct, count(*) - count(age) AS undated,
       count_if(age = 0) / nullif(count(age), 0) * 100 AS same_day_pct,
       CAST(quantile_disc(age, 0.5) AS INTEGER) AS median_age, CAST(quantile_disc(age, 0.95) AS INTEGER) AS p95_age
FROM r GROUP BY platform_name, source_type
"""


def duplicate_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Whether leaving repeated rows in the working table changes the published shares."""
    return comparison.duplicate_sensitivity(prepare.version_rows(read_table(spark, root, DECISIONS))).orderBy("platform_name")


def _shares_sql(rows: str, suffix: str) -> str:
    """Row number, automation, catch-all visibility and category shares of first-version ``rows``, in DuckDB SQL."""
    bleed = ", ".join(f"'{label}'" for label in defaults.BOUNDARY_BLEED_LABELS)
    return f"""
n{suffix} AS (SELECT platform_name, count(*) AS n, count_if(contains(decision_visibility, 'DECISION_VISIBILITY_OTHER')) / nullif(count(decision_visibility), 0) * 100 AS other
      FROM {rows} GROUP BY ALL),
c{suffix} AS (SELECT * FROM {rows} WHERE category IS NOT NULL AND category NOT IN ({bleed})),
a{suffix} AS (SELECT platform_name, count_if(automated_decision = 'AUTOMATED_DECISION_FULLY') / count(*) * 100 AS fully FROM c{suffix} GROUP BY ALL),
p{suffix} AS (SELECT platform_name, category, count(*) / sum(count(*)) OVER (PARTITION BY platform_name) * 100 AS pct FROM c{suffix} GROUP BY platform_name, category)"""


DUPLICATE_SENSITIVITY_SQL = f"""
WITH v AS ({V1_ROWS_SQL}), d AS (SELECT DISTINCT * FROM v), {_shares_sql("v", "1")}, {_shares_sql("d", "2")},
m AS (SELECT platform_name, max(abs(p1.pct - p2.pct)) AS change FROM p1 JOIN p2 USING (platform_name, category) GROUP BY ALL)
SELECT platform_name, n1.n AS all_rows, n2.n AS reduced_rows, nullif(a1.fully, 0) AS automated_pct, nullif(a2.fully, 0) AS automated_pct_reduced,
       nullif(n1.other, 0) AS other_visibility_pct, nullif(n2.other, 0) AS other_visibility_pct_reduced, change AS max_category_change
FROM n1 JOIN n2 USING (platform_name) LEFT JOIN a1 USING (platform_name) LEFT JOIN a2 USING (platform_name) LEFT JOIN m USING (platform_name)
"""


MONTHLY_COUNTS_SCHEMA = "platform string, month date, row_count bigint"


def monthly_counts_of_inputs(spark: SparkSession, inputs: Mapping[str, str], out: str) -> DataFrame:
    """Rows per platform and month over those of the inputs ``{platform: path}`` that exist, also written to ``out`` as a headed CSV.

    A missing input gives a warning. If all are missing, nothing is written and the result is empty.
    """
    found = available_inputs(spark, inputs)
    if not found:
        return empty_table(spark, MONTHLY_COUNTS_SCHEMA)
    counts = shares.monthly_row_counts(read_platform_inputs(spark, found)).orderBy("platform", "month")
    return sinks.read_result_csv(spark, sinks.write_result_csv(counts, out), MONTHLY_COUNTS_SCHEMA)


def platform_comparison_report(spark: SparkSession, inputs: Mapping[str, str], audience: DataFrame) -> DataFrame:
    """Compare platforms given as one statement table each, ``{platform: path}``, in one report."""
    rows = prepare.filter_api_version(read_platform_inputs(spark, inputs))
    return comparison.platform_comparison(rows, audience).orderBy("platform_name")


PLATFORM_COMPARISON_REPORT_SQL = f"""
WITH v AS (SELECT platform_name, count(*) AS v1_rows FROM ({V1_ROWS_SQL}) GROUP BY ALL),
i AS (SELECT platform_name, intensity_rate FROM ({MONTHLY_INTENSITY_SQL}) WHERE month = '2025-02')
SELECT v.platform_name, v1_rows, i.intensity_rate AS feb_intensity_rate, a.pct AS automated_pct,
       o.pct AS other_visibility_pct, top_category, top_pct
FROM v LEFT JOIN i ON i.platform_name = v.platform_name
LEFT JOIN ({AUTOMATION_RATE_SQL}) a ON a.platform_name = v.platform_name
LEFT JOIN ({OTHER_VISIBILITY_SHARE_SQL}) o ON o.platform_name = v.platform_name
LEFT JOIN ({TOP_CATEGORY_SQL}) t ON t.platform_name = v.platform_name
"""
