"""Analysis jobs over the working table (``decisions``) and audience figures.

Each job is followed by reference SQL that states the same result for DuckDB
over the same tables (registered as views under their table names); the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sorlens import defaults
from sorlens.operators import intensity, prepare, shares
from sorlens.session import new_run_dir
from sorlens.sources import sinks
from sorlens.sources.tables import AUDIENCE, DECISIONS, read_table

# Canonical platform spelling in DuckDB SQL: a trailing " (formerly ...)" removed.
PLATFORM_SQL = r"regexp_replace(platform_name, ' \(formerly .*\)$', '')"

# First-version rows with canonical platform names, in DuckDB SQL.
V1_ROWS_SQL = f"""
SELECT * REPLACE ({PLATFORM_SQL} AS platform_name)
FROM decisions WHERE api_version = 'v1'
"""

# The analysis cohort in DuckDB SQL: v1 rows, null and boundary-bleed labels removed.
COHORT_SQL = f"""
SELECT * FROM ({V1_ROWS_SQL})
WHERE category IS NOT NULL
  AND category NOT IN ('OTHER_VIOLATION_TC', 'CYBER_VIOLENCE', 'UNSAFE_AND_PROHIBITED_PRODUCTS')
"""


def _decisions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DECISIONS)


def analysis_cohort(spark: SparkSession, root: str) -> DataFrame:
    """First-version rows of all platforms, one spelling each, bleed labels removed."""
    return prepare.analysis_cohort(_decisions(spark, root))


ANALYSIS_COHORT_SQL = COHORT_SQL


def category_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Share of each platform's cohort rows per stored category label."""
    cohort = prepare.analysis_cohort(_decisions(spark, root))
    return shares.category_distribution(cohort).orderBy(
        "platform_name", F.desc("count"), F.asc_nulls_first("category")
    )


CATEGORY_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT platform_name, category, count(*) AS count FROM ({COHORT_SQL}) GROUP BY ALL)
SELECT platform_name, category, count,
       count / sum(count) OVER (PARTITION BY platform_name) * 100 AS pct
FROM c
"""


def category_distribution_unprefixed(spark: SparkSession, root: str) -> DataFrame:
    """Category shares with the bleed labels removed whether or not they are prefixed."""
    cohort = prepare.analysis_cohort(_decisions(spark, root), match="unprefixed")
    return shares.category_distribution(cohort).orderBy(
        "platform_name", F.desc("count"), F.asc_nulls_first("category")
    )


CATEGORY_DISTRIBUTION_UNPREFIXED_SQL = f"""
WITH r AS (
  SELECT * FROM ({V1_ROWS_SQL})
  WHERE category IS NOT NULL
    AND (CASE WHEN starts_with(category, 'STATEMENT_CATEGORY_') THEN category[20:] ELSE category END)
        NOT IN ('OTHER_VIOLATION_TC', 'CYBER_VIOLENCE', 'UNSAFE_AND_PROHIBITED_PRODUCTS')
), c AS (SELECT platform_name, category, count(*) AS count FROM r GROUP BY ALL)
SELECT platform_name, category, count,
       count / sum(count) OVER (PARTITION BY platform_name) * 100 AS pct
FROM c
"""


def top_category(spark: SparkSession, root: str) -> DataFrame:
    """Each platform's most frequent cohort category and its share."""
    return shares.top_category(prepare.analysis_cohort(_decisions(spark, root))).orderBy("platform_name")


TOP_CATEGORY_SQL = f"""
WITH c AS (SELECT platform_name, category, count(*) AS n FROM ({COHORT_SQL}) GROUP BY ALL),
s AS (SELECT *, n / sum(n) OVER (PARTITION BY platform_name) * 100 AS pct,
             row_number() OVER (PARTITION BY platform_name ORDER BY n DESC, category ASC) AS rk FROM c)
SELECT platform_name, category AS top_category, pct AS top_pct FROM s WHERE rk = 1
"""


def automation_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of each platform's cohort rows that were fully automated."""
    return shares.automation_rate(prepare.analysis_cohort(_decisions(spark, root))).orderBy("platform_name")


AUTOMATION_RATE_SQL = f"""
SELECT platform_name, 'AUTOMATED_DECISION_FULLY' AS automated_decision,
       count_if(automated_decision = 'AUTOMATED_DECISION_FULLY') AS count,
       count_if(automated_decision = 'AUTOMATED_DECISION_FULLY') / count(*) * 100 AS pct
FROM ({COHORT_SQL}) GROUP BY platform_name
HAVING count_if(automated_decision = 'AUTOMATED_DECISION_FULLY') > 0
"""


def automation_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Share of fully automated decisions per platform and stored category."""
    cohort = prepare.analysis_cohort(_decisions(spark, root))
    return shares.automation_rate_by_category(cohort).orderBy("platform_name", F.desc("pct"), "category")


AUTOMATION_RATE_BY_CATEGORY_SQL = f"""
SELECT platform_name, category, 'AUTOMATED_DECISION_FULLY' AS automated_decision,
       count_if(automated_decision = 'AUTOMATED_DECISION_FULLY') AS count,
       count_if(automated_decision = 'AUTOMATED_DECISION_FULLY') / count(*) * 100 AS pct
FROM ({COHORT_SQL}) GROUP BY platform_name, category
HAVING count_if(automated_decision = 'AUTOMATED_DECISION_FULLY') > 0
"""


def monthly_category_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Category shares of the cohort per platform and month, to follow the mix around the event month."""
    cohort = prepare.analysis_cohort(_decisions(spark, root))
    return shares.monthly_category_distribution(cohort).orderBy(
        "platform_name", "month", F.desc("count"), "category"
    )


MONTHLY_CATEGORY_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT platform_name, strftime(application_date, '%Y-%m') AS month, category, count(*) AS count
           FROM ({COHORT_SQL}) GROUP BY ALL)
SELECT platform_name, month, category, count,
       count / sum(count) OVER (PARTITION BY platform_name, month) * 100 AS pct
FROM c
"""


def detection_decision_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Cohort rows per platform by automated detection and automated decision, with shares."""
    cohort = prepare.analysis_cohort(_decisions(spark, root))
    return shares.detection_decision_crosstab(cohort).orderBy(
        "platform_name", F.desc("count"), F.asc_nulls_first("automated_detection"), F.asc_nulls_first("automated_decision")
    )


DETECTION_DECISION_CROSSTAB_SQL = f"""
WITH c AS (SELECT platform_name, automated_detection, automated_decision, count(*) AS count
           FROM ({COHORT_SQL}) GROUP BY ALL)
SELECT platform_name, automated_detection, automated_decision, count,
       count / sum(count) OVER (PARTITION BY platform_name) * 100 AS pct
FROM c
"""


def visibility_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of v1 rows over the whole stored visibility text, null included."""
    rows = prepare.version_rows(_decisions(spark, root))
    return shares.visibility_distribution(rows).orderBy("platform_name", F.desc("count"), "decision_visibility")


VISIBILITY_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT platform_name, decision_visibility, count(*) AS count FROM ({V1_ROWS_SQL}) GROUP BY ALL)
SELECT platform_name, decision_visibility, count,
       count / sum(count) OVER (PARTITION BY platform_name) * 100 AS pct
FROM c
"""


def other_visibility_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of v1 rows with a known visibility that use the catch-all OTHER code."""
    rows = prepare.version_rows(_decisions(spark, root))
    return shares.other_visibility_share(rows).orderBy("platform_name")


OTHER_VISIBILITY_SHARE_SQL = f"""
SELECT platform_name, 'OTHER' AS visibility_class,
       count_if(contains(decision_visibility, 'DECISION_VISIBILITY_OTHER')) AS count,
       count_if(contains(decision_visibility, 'DECISION_VISIBILITY_OTHER')) / count(*) * 100 AS pct
FROM ({V1_ROWS_SQL}) WHERE decision_visibility IS NOT NULL
GROUP BY platform_name
HAVING count_if(contains(decision_visibility, 'DECISION_VISIBILITY_OTHER')) > 0
"""


def monthly_other_visibility_share(spark: SparkSession, root: str) -> DataFrame:
    """Granularity proxy per month: share of v1 rows with a known visibility that use the OTHER code."""
    rows = prepare.version_rows(_decisions(spark, root))
    return shares.monthly_other_visibility_share(rows).orderBy("platform_name", "month")


MONTHLY_OTHER_VISIBILITY_SHARE_SQL = f"""
SELECT platform_name, strftime(application_date, '%Y-%m') AS month, 'OTHER' AS visibility_class,
       count_if(contains(decision_visibility, 'DECISION_VISIBILITY_OTHER')) AS count,
       count_if(contains(decision_visibility, 'DECISION_VISIBILITY_OTHER')) / count(*) * 100 AS pct
FROM ({V1_ROWS_SQL}) WHERE decision_visibility IS NOT NULL
GROUP BY ALL
HAVING count_if(contains(decision_visibility, 'DECISION_VISIBILITY_OTHER')) > 0
"""


def granularity_deviation(spark: SparkSession, root: str) -> DataFrame:
    """Relative change of the catch-all visibility share from January to the February election month."""
    months = (defaults.BASE_MONTH, defaults.TARGET_MONTH)
    rows = prepare.version_rows(_decisions(spark, root)).where(intensity.in_months(months))
    monthly = shares.monthly_other_visibility_share(rows)
    return intensity.period_deviation(monthly, "pct", *months).orderBy("platform_name")


def monthly_intensity(spark: SparkSession, root: str) -> DataFrame:
    """v1 decisions per million monthly active recipients, per platform and month."""
    rows = prepare.version_rows(_decisions(spark, root))
    audience = read_table(spark, root, AUDIENCE)
    return intensity.monthly_intensity(rows, audience).orderBy("platform_name", "month")


# Monthly v1 counts joined to the audience figures, in DuckDB SQL.
MONTHLY_INTENSITY_SQL = f"""
WITH c AS (SELECT platform_name, strftime(application_date, '%Y-%m') AS month, count(*) AS raw_count
           FROM ({V1_ROWS_SQL}) GROUP BY ALL),
a AS (SELECT DISTINCT platform_name, month, amar FROM audience)
SELECT c.platform_name, c.month, raw_count, amar,
       round_even(raw_count / nullif(amar, 0) * 1000000, 2) AS intensity_rate
FROM c JOIN a ON c.platform_name = a.platform_name AND c.month = a.month
"""


def monthly_automation_rate(spark: SparkSession, root: str) -> DataFrame:
    """Fully automated share per platform for January and February."""
    cohort = prepare.analysis_cohort(_decisions(spark, root))
    return intensity.monthly_automation_rate(cohort).orderBy("platform_name", "month")


MONTHLY_AUTOMATION_RATE_SQL = f"""
SELECT platform_name, strftime(application_date, '%Y-%m') AS month,
       count_if(automated_decision = 'AUTOMATED_DECISION_FULLY') / count(*) * 100 AS auto_pct
FROM ({COHORT_SQL})
WHERE strftime(application_date, '%Y-%m') IN ('2025-01', '2025-02')
GROUP BY ALL
HAVING count_if(automated_decision = 'AUTOMATED_DECISION_FULLY') > 0
"""


def intensity_deviation(spark: SparkSession, root: str) -> DataFrame:
    """Change in monthly intensity from January to the February election month."""
    rows = prepare.version_rows(_decisions(spark, root))
    audience = read_table(spark, root, AUDIENCE)
    return intensity.intensity_deviation(rows, audience).orderBy("platform_name")


# Relative change from January to February of a monthly rate table m(platform_name, month, rate).
_DEVIATION_TEMPLATE = """
SELECT j.platform_name, j.rate AS jan_rate, f.rate AS feb_rate,
       round_even((f.rate - j.rate) / nullif(j.rate, 0) * 100, 2) AS pct_deviation
FROM m j JOIN m f ON j.platform_name = f.platform_name
WHERE j.month = '2025-01' AND f.month = '2025-02'
"""

GRANULARITY_DEVIATION_SQL = f"""
WITH m AS (SELECT platform_name, month, pct AS rate FROM ({MONTHLY_OTHER_VISIBILITY_SHARE_SQL}))
{_DEVIATION_TEMPLATE}
"""


INTENSITY_DEVIATION_SQL = f"""
WITH i AS ({MONTHLY_INTENSITY_SQL}),
m AS (SELECT platform_name, month, intensity_rate AS rate FROM i)
{_DEVIATION_TEMPLATE}
"""


def automation_deviation(spark: SparkSession, root: str) -> DataFrame:
    """Relative change of the fully automated share from January to February."""
    cohort = prepare.analysis_cohort(_decisions(spark, root))
    return intensity.automation_deviation(cohort).orderBy("platform_name")


AUTOMATION_DEVIATION_SQL = f"""
WITH a AS ({MONTHLY_AUTOMATION_RATE_SQL}),
m AS (SELECT platform_name, month, auto_pct AS rate FROM a)
{_DEVIATION_TEMPLATE}
"""


def category_automation_deviation(spark: SparkSession, root: str) -> DataFrame:
    """Relative change of the fully automated share from January to February per platform and category."""
    cohort = prepare.analysis_cohort(_decisions(spark, root))
    return intensity.category_automation_deviation(cohort).orderBy("platform_name", "category")


CATEGORY_AUTOMATION_DEVIATION_SQL = f"""
WITH m AS (
  SELECT platform_name, category, strftime(application_date, '%Y-%m') AS month,
         count_if(automated_decision = 'AUTOMATED_DECISION_FULLY') / count(*) * 100 AS rate
  FROM ({COHORT_SQL})
  WHERE strftime(application_date, '%Y-%m') IN ('2025-01', '2025-02')
  GROUP BY ALL
  HAVING count_if(automated_decision = 'AUTOMATED_DECISION_FULLY') > 0
)
SELECT j.platform_name, j.category, j.rate AS jan_rate, f.rate AS feb_rate,
       round_even((f.rate - j.rate) / nullif(j.rate, 0) * 100, 2) AS pct_deviation
FROM m j JOIN m f ON j.platform_name = f.platform_name AND j.category = f.category
WHERE j.month = '2025-01' AND f.month = '2025-02'
"""


def election_deviation_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per platform with its intensity and automation deviations, from one read."""
    rows = prepare.version_rows(_decisions(spark, root))
    audience = read_table(spark, root, AUDIENCE)
    return intensity.election_deviation_summary(rows, audience).orderBy("platform_name")


ELECTION_DEVIATION_SUMMARY_SQL = f"""
WITH i AS ({INTENSITY_DEVIATION_SQL}), a AS ({AUTOMATION_DEVIATION_SQL})
SELECT coalesce(i.platform_name, a.platform_name) AS platform_name,
       i.pct_deviation AS intensity_pct_deviation, a.pct_deviation AS automation_pct_deviation
FROM i FULL JOIN a ON i.platform_name = a.platform_name
"""


def election_granularity_summary(spark: SparkSession, root: str) -> DataFrame:
    """One election-month row per platform with the intensity, automation and granularity deviations."""
    rows = prepare.version_rows(_decisions(spark, root))
    audience = read_table(spark, root, AUDIENCE)
    return intensity.election_deviation_summary(rows, audience, with_granularity=True).orderBy("platform_name")


ELECTION_GRANULARITY_SUMMARY_SQL = f"""
WITH s AS ({ELECTION_DEVIATION_SUMMARY_SQL}), g AS ({GRANULARITY_DEVIATION_SQL})
SELECT coalesce(s.platform_name, g.platform_name) AS platform_name,
       s.intensity_pct_deviation, s.automation_pct_deviation, g.pct_deviation AS granularity_pct_deviation
FROM s FULL JOIN g ON s.platform_name = g.platform_name
"""


def audience_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Platform-months of v1 rows that lack a usable audience figure."""
    rows = prepare.version_rows(_decisions(spark, root))
    audience = read_table(spark, root, AUDIENCE)
    return intensity.audience_coverage(rows, audience).orderBy("platform_name", "month")


AUDIENCE_COVERAGE_SQL = f"""
WITH c AS (SELECT platform_name, strftime(application_date, '%Y-%m') AS month, count(*) AS raw_count
           FROM ({V1_ROWS_SQL}) GROUP BY ALL),
a AS (SELECT DISTINCT platform_name, month, amar FROM audience)
SELECT c.platform_name, c.month, raw_count,
       CASE WHEN amar IS NULL THEN 'no_figure' ELSE 'zero_figure' END AS reason
FROM c LEFT JOIN a ON c.platform_name = a.platform_name AND c.month = a.month
WHERE amar IS NULL OR amar = 0
"""


def api_version_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each schema version within each platform."""
    return shares.api_version_distribution(_decisions(spark, root)).orderBy("platform_name", "api_version")


API_VERSION_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT {PLATFORM_SQL} AS platform_name, api_version, count(*) AS count FROM decisions GROUP BY ALL)
SELECT platform_name, api_version, count,
       count / sum(count) OVER (PARTITION BY platform_name) * 100 AS pct
FROM c
"""


def date_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest decision date per platform."""
    return shares.date_coverage(_decisions(spark, root)).orderBy("platform_name")


DATE_COVERAGE_SQL = f"""
SELECT {PLATFORM_SQL} AS platform_name,
       min(CAST(application_date AS DATE)) AS earliest, max(CAST(application_date AS DATE)) AS latest
FROM decisions GROUP BY ALL
"""


def platform_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per platform with a grand total row (platform_name null)."""
    return shares.platform_row_counts(_decisions(spark, root)).orderBy(F.asc_nulls_last("platform_name"))


PLATFORM_ROW_COUNTS_SQL = f"""
SELECT {PLATFORM_SQL} AS platform_name, count(*) AS row_count FROM decisions GROUP BY ALL
UNION ALL
SELECT NULL, count(*) FROM decisions
"""

MONTHLY_ROW_COUNTS_SCHEMA = "platform string, month date, row_count bigint"


def monthly_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per lower-case platform and month, written as a headed CSV report.

    Returns the report as read back from the CSV.
    """
    counts = shares.monthly_row_counts(_decisions(spark, root)).orderBy("platform", "month")
    path = sinks.write_result_csv(counts, new_run_dir(spark, "monthly_row_counts"))
    return sinks.read_result_csv(spark, path, MONTHLY_ROW_COUNTS_SCHEMA)


MONTHLY_ROW_COUNTS_SQL = f"""
SELECT lower({PLATFORM_SQL}) AS platform,
       CAST(date_trunc('month', application_date) AS DATE) AS month, count(*) AS row_count
FROM decisions GROUP BY ALL
"""


def category_version_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per platform, stored category and schema version."""
    return shares.category_version_counts(_decisions(spark, root)).orderBy(
        F.asc_nulls_first("category"), F.desc("record_count"), "platform_name", "api_version"
    )


CATEGORY_VERSION_COUNTS_SQL = f"""
SELECT {PLATFORM_SQL} AS platform_name, category, api_version, count(*) AS record_count
FROM decisions GROUP BY ALL
"""
