"""Jobs on category labels: harmonization, clusters, vocabulary and documentation.

Each job is followed by its reference SQL for DuckDB over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sorlens.operators import taxonomy as T
from sorlens.plans.analysis import PLATFORM_SQL
from sorlens.session import new_run_dir
from sorlens.sources import sinks
from sorlens.sources.tables import ANOMALY_RULES, DECISIONS, TAXONOMY, read_table

# The two platforms compared by the usage and overlap reports.
FIRST_PLATFORM = "Vidora"
SECOND_PLATFORM = "Natter"


def _decisions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DECISIONS)


def _taxonomy(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TAXONOMY)


def harmonize_categories(spark: SparkSession, root: str) -> DataFrame:
    """Write the harmonized working table as a new output and return it.

    Fails before writing if the taxonomy repeats a label. The rows written are
    counted while they are written and must equal the input rows.
    """
    decisions = _decisions(spark, root)
    out = T.harmonize_categories(decisions, _taxonomy(spark, root))
    rows_written = Observation("harmonized")
    path = new_run_dir(spark, "harmonized")
    out.observe(rows_written, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    written = rows_written.get["rows"]
    expected = decisions.count()
    if written != expected:
        raise RuntimeError(f"harmonized rows {written} differ from input rows {expected}")
    return spark.read.parquet(path)


HARMONIZE_CATEGORIES_SQL = """
SELECT d.*, d.category AS category_raw, t.super_cluster AS category_harmonized,
       CAST(d.application_date AS DATE) AS application_date_raw,
       CAST(d.application_date AS DATE) AS application_date_harmonized
FROM decisions d LEFT JOIN taxonomy t ON d.category = t.original_category
"""


def unmapped_categories(spark: SparkSession, root: str) -> DataFrame:
    """Stored labels the taxonomy does not map, with their row counts."""
    return T.unmapped_categories(_decisions(spark, root), _taxonomy(spark, root)).orderBy(
        F.desc("record_count"), "category"
    )


UNMAPPED_CATEGORIES_SQL = """
SELECT category, count(*) AS record_count FROM decisions
WHERE category IS NULL OR category NOT IN (SELECT original_category FROM taxonomy)
GROUP BY category
"""


def taxonomy_usage(spark: SparkSession, root: str) -> DataFrame:
    """Every taxonomy row beside whether Vidora and Natter used its label."""
    return T.taxonomy_usage(_taxonomy(spark, root), _decisions(spark, root), FIRST_PLATFORM, SECOND_PLATFORM).orderBy(
        "original_category"
    )


TAXONOMY_USAGE_SQL = f"""
WITH d AS (SELECT {PLATFORM_SQL} AS p, category FROM decisions)
SELECT t.original_category, t.api_version, t.mapping_type, t.super_cluster,
       CASE WHEN EXISTS (SELECT 1 FROM d WHERE p = 'Vidora' AND category = t.original_category)
            THEN t.original_category END AS vidora_original_category,
       CASE WHEN EXISTS (SELECT 1 FROM d WHERE p = 'Natter' AND category = t.original_category)
            THEN t.original_category END AS natter_original_category
FROM taxonomy t
"""


def cluster_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Rows per platform, super-cluster and schema version."""
    return T.cluster_breakdown(_decisions(spark, root), _taxonomy(spark, root)).orderBy(
        "platform_name", F.asc_nulls_first("super_cluster"), "api_version"
    )


CLUSTER_BREAKDOWN_SQL = f"""
SELECT {PLATFORM_SQL} AS platform_name, t.super_cluster, d.api_version, count(*) AS total_records
FROM decisions d LEFT JOIN taxonomy t ON d.category = t.original_category
GROUP BY ALL
"""


def version_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Per platform and anomaly rule: rows with the flagged label in the flagged version."""
    rules = read_table(spark, root, ANOMALY_RULES)
    return T.version_anomalies(_decisions(spark, root), rules).orderBy("platform_name", "category", "api_version")


VERSION_ANOMALIES_SQL = f"""
WITH p AS (SELECT DISTINCT {PLATFORM_SQL} AS platform_name FROM decisions),
r AS (SELECT DISTINCT category, api_version FROM anomaly_rules),
c AS (SELECT {PLATFORM_SQL} AS platform_name, category, api_version, count(*) AS n FROM decisions GROUP BY ALL)
SELECT p.platform_name, r.category, r.api_version, coalesce(c.n, 0) AS record_count
FROM p CROSS JOIN r
LEFT JOIN c ON c.platform_name = p.platform_name AND c.category = r.category AND c.api_version = r.api_version
"""


def super_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Distinct super-clusters of the taxonomy with their label counts."""
    return T.super_clusters(_taxonomy(spark, root)).orderBy("super_cluster")


SUPER_CLUSTERS_SQL = """
SELECT super_cluster, count(*) AS label_count FROM taxonomy GROUP BY super_cluster
"""


def harmonized_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per platform and harmonized category, versions pooled."""
    return T.harmonized_distribution(_decisions(spark, root), _taxonomy(spark, root)).orderBy(
        "platform_name", F.desc("record_count"), F.asc_nulls_first("category_harmonized")
    )


HARMONIZED_DISTRIBUTION_SQL = f"""
SELECT {PLATFORM_SQL} AS platform_name, t.super_cluster AS category_harmonized, count(*) AS record_count
FROM decisions d LEFT JOIN taxonomy t ON d.category = t.original_category
GROUP BY ALL
"""


def category_documentation(spark: SparkSession, root: str) -> DataFrame:
    """Per platform and version: each label's cluster, count and share, with totals."""
    return T.category_documentation(_decisions(spark, root), _taxonomy(spark, root)).orderBy(
        "platform_name", "api_version", F.desc("record_count"), F.asc_nulls_first("category_raw")
    )


CATEGORY_DOCUMENTATION_SQL = f"""
WITH c AS (
  SELECT {PLATFORM_SQL} AS platform_name, api_version, category AS category_raw, count(*) AS record_count
  FROM decisions GROUP BY ALL
)
SELECT c.platform_name, c.api_version, c.category_raw, t.super_cluster, c.record_count,
       round_even(c.record_count / sum(c.record_count) OVER w * 100, 4) AS share_pct,
       CAST(sum(c.record_count) OVER w AS BIGINT) AS total_records,
       count(*) OVER w AS distinct_labels
FROM c LEFT JOIN taxonomy t ON c.category_raw = t.original_category
WINDOW w AS (PARTITION BY c.platform_name, c.api_version)
"""


def distinct_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct labels per platform and version, null counted as one value."""
    return T.distinct_category_counts(_decisions(spark, root)).orderBy("platform_name", "api_version")


DISTINCT_CATEGORY_COUNTS_SQL = f"""
SELECT {PLATFORM_SQL} AS platform_name, api_version,
       count(DISTINCT category) + max(CASE WHEN category IS NULL THEN 1 ELSE 0 END) AS unique_categories
FROM decisions GROUP BY ALL
"""


def category_sets_by_version(spark: SparkSession, root: str) -> DataFrame:
    """The sorted label set of each schema version, platforms pooled."""
    return T.category_sets_by_version(_decisions(spark, root)).orderBy("api_version")


CATEGORY_SETS_BY_VERSION_SQL = """
SELECT api_version,
       coalesce(list_sort(list(DISTINCT category) FILTER (WHERE category IS NOT NULL)), []) AS categories,
       count(DISTINCT category) AS category_count,
       bool_or(category IS NULL) AS has_null
FROM decisions GROUP BY api_version
"""


def vocabulary_drift(spark: SparkSession, root: str) -> DataFrame:
    """Every label classified by the schema versions it occurs in."""
    return T.vocabulary_drift(_decisions(spark, root)).orderBy("drift_class", "category")


VOCABULARY_DRIFT_SQL = """
SELECT category, bool_or(api_version = 'v1') AS in_v1, bool_or(api_version = 'v2') AS in_v2,
       CASE WHEN bool_or(api_version = 'v1') AND bool_or(api_version = 'v2') THEN 'both'
            WHEN bool_or(api_version = 'v1') THEN 'v1_only' ELSE 'v2_only' END AS drift_class
FROM decisions WHERE category IS NOT NULL GROUP BY category
"""


def vocabulary_set_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Labels used in both schema versions, only in the first, or only in the second: three sets and their sizes."""
    return T.vocabulary_sets(T.vocabulary_drift(_decisions(spark, root))).orderBy("drift_class")


VOCABULARY_SET_SIZES_SQL = f"""
SELECT drift_class, count(category) AS label_count, coalesce(list_sort(list(category) FILTER (WHERE category IS NOT NULL)), []) AS labels
FROM (VALUES ('both'), ('v1_only'), ('v2_only')) c(drift_class) LEFT JOIN ({VOCABULARY_DRIFT_SQL}) d USING (drift_class)
GROUP BY drift_class
"""


def vocabulary_drift_by_platform(spark: SparkSession, root: str) -> DataFrame:
    """Every label of each platform classified by the schema versions it occurs in on that platform."""
    return T.vocabulary_drift(_decisions(spark, root), by=("platform_name",)).orderBy(
        "platform_name", "drift_class", "category"
    )


VOCABULARY_DRIFT_BY_PLATFORM_SQL = f"""
SELECT {PLATFORM_SQL} AS platform_name, category,
       bool_or(api_version = 'v1') AS in_v1, bool_or(api_version = 'v2') AS in_v2,
       CASE WHEN bool_or(api_version = 'v1') AND bool_or(api_version = 'v2') THEN 'both'
            WHEN bool_or(api_version = 'v1') THEN 'v1_only' ELSE 'v2_only' END AS drift_class
FROM decisions WHERE category IS NOT NULL GROUP BY ALL
"""


def platform_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Labels used by Vidora, Natter or both, with each platform's rows."""
    return T.platform_overlap(_decisions(spark, root), FIRST_PLATFORM, SECOND_PLATFORM).orderBy("used_by", "category")


PLATFORM_OVERLAP_SQL = f"""
WITH d AS (SELECT {PLATFORM_SQL} AS p, category FROM decisions WHERE category IS NOT NULL),
c AS (SELECT category, count_if(p = 'Vidora') AS first_rows, count_if(p = 'Natter') AS second_rows
      FROM d WHERE p IN ('Vidora', 'Natter') GROUP BY category)
SELECT category,
       CASE WHEN first_rows > 0 AND second_rows > 0 THEN 'both'
            WHEN first_rows > 0 THEN 'Vidora' ELSE 'Natter' END AS used_by,
       first_rows, second_rows
FROM c
"""
