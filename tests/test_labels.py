"""Label jobs against their reference SQL, and label edge cases."""

from __future__ import annotations

import pytest

from sqlcompare import assert_same_rows
from sorlens.operators import taxonomy as T
from sorlens.plans import labels as L

CASES = [
    (L.harmonize_categories, L.HARMONIZE_CATEGORIES_SQL),
    (L.unmapped_categories, L.UNMAPPED_CATEGORIES_SQL),
    (L.taxonomy_usage, L.TAXONOMY_USAGE_SQL),
    (L.cluster_breakdown, L.CLUSTER_BREAKDOWN_SQL),
    (L.version_anomalies, L.VERSION_ANOMALIES_SQL),
    (L.super_clusters, L.SUPER_CLUSTERS_SQL),
    (L.harmonized_distribution, L.HARMONIZED_DISTRIBUTION_SQL),
    (L.category_documentation, L.CATEGORY_DOCUMENTATION_SQL),
    (L.distinct_category_counts, L.DISTINCT_CATEGORY_COUNTS_SQL),
    (L.category_sets_by_version, L.CATEGORY_SETS_BY_VERSION_SQL),
    (L.vocabulary_drift, L.VOCABULARY_DRIFT_SQL),
    (L.platform_overlap, L.PLATFORM_OVERLAP_SQL),
    (L.vocabulary_set_sizes, L.VOCABULARY_SET_SIZES_SQL),
    (L.vocabulary_drift_by_platform, L.VOCABULARY_DRIFT_BY_PLATFORM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, small_root, job, sql):
    assert assert_same_rows(job(spark, small_root), small_root, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_root, job, sql):
    assert_same_rows(job(spark, odd_root), odd_root, sql)


# The taxonomies, rules and decisions in the tests below are made up for them.


def test_repeated_taxonomy_label_is_rejected(spark):
    tax = spark.createDataFrame(
        [("STATEMENT_CATEGORY_X", "both", "C1", "direct", "g", "n"), ("STATEMENT_CATEGORY_X", "both", "C2", "direct", "g", "n")],
        "original_category string, api_version string, super_cluster string, mapping_type string, dsa_legal_basis string, notes string",
    )
    decisions = spark.createDataFrame([("u1", "STATEMENT_CATEGORY_X")], "uuid string, category string")
    with pytest.raises(ValueError):
        T.harmonize_categories(decisions, tax)


def test_unknown_and_null_labels_map_to_null_and_keep_rows(spark):
    tax = spark.createDataFrame(
        [("STATEMENT_CATEGORY_A", "both", "CA", "direct", "g", "n")],
        "original_category string, api_version string, super_cluster string, mapping_type string, dsa_legal_basis string, notes string",
    )
    rows = [("1", "STATEMENT_CATEGORY_A"), ("2", "A"), ("3", None), ("3", None), ("4", "STATEMENT_CATEGORY_A ")]
    decisions = spark.createDataFrame(rows, "uuid string, category string").selectExpr(
        "*", "timestamp_ntz'2025-03-01 00:00:00' AS application_date"
    )
    out = T.harmonize_categories(decisions, tax)
    got = sorted((r.uuid, r.category_harmonized) for r in out.collect())
    assert got == [("1", "CA"), ("2", None), ("3", None), ("3", None), ("4", None)]


def test_rule_without_match_counts_zero(spark):
    decisions = spark.createDataFrame(
        [("P", "L1", "v1"), ("P (formerly Q)", "L1", "v1"), ("R", "L2", "v2")],
        "platform_name string, category string, api_version string",
    )
    rules = spark.createDataFrame([("L1", "v1", "x"), ("L9", "v2", "y")], "category string, api_version string, note string")
    got = sorted(tuple(r) for r in T.version_anomalies(decisions, rules).collect())
    assert got == [("P", "L1", "v1", 2), ("P", "L9", "v2", 0), ("R", "L1", "v1", 0), ("R", "L9", "v2", 0)]


def test_distinct_count_counts_null_as_value(spark):
    decisions = spark.createDataFrame(
        [("P", "a", "v1"), ("P", "b", "v1"), ("P", None, "v1"), ("P", "a", "v1")],
        "platform_name string, category string, api_version string",
    )
    assert T.distinct_category_counts(decisions).collect()[0]["unique_categories"] == 3


def test_every_vocabulary_set_is_listed_even_without_labels(spark):
    decisions = spark.createDataFrame([("P", "b", "v1"), ("P", "a", "v1"), ("P", None, "v2")], "platform_name string, category string, api_version string")
    sets = [tuple(r) for r in T.vocabulary_sets(T.vocabulary_drift(decisions)).collect()]
    assert sets == [("both", 0, []), ("v1_only", 2, ["a", "b"]), ("v2_only", 0, [])]
    assert T.vocabulary_sets(T.vocabulary_drift(decisions.limit(0))).count() == 3


def test_version_anomalies_takes_any_number_of_rules(spark):
    decisions = spark.createDataFrame([("Vidora", "C7", "v1")] * 3 + [("Natter", "C1", "v2")], "platform_name string, category string, api_version string")
    rules = spark.createDataFrame([(f"C{k}", "v1") for k in range(1_500)], "category string, api_version string")
    got = T.version_anomalies(decisions, rules)
    assert got.count() == 3_000
    assert [tuple(r) for r in got.where("record_count > 0").collect()] == [("Vidora", "C7", "v1", 3)]
