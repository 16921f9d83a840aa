"""Quality jobs against their reference SQL; estimates against exact counts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sqlcompare import assert_same_rows, duck_rows
from sorlens.operators import quality as Q
from sorlens.operators import validation
from sorlens.plans import quality as QP

CASES = [
    (QP.null_report, QP.NULL_REPORT_SQL),
    (QP.filtered_null_report, QP.FILTERED_NULL_REPORT_SQL),
    (QP.screen_working_table, QP.SCREEN_WORKING_TABLE_SQL),
    (QP.duplicate_audit, QP.DUPLICATE_AUDIT_SQL),
    (QP.column_domains, QP.COLUMN_DOMAINS_SQL),
    (QP.top_values, QP.TOP_VALUES_SQL),
    (QP.top_territorial_scopes, QP.TOP_TERRITORIAL_SCOPES_SQL),
    (QP.null_empty_profile, QP.NULL_EMPTY_PROFILE_SQL),
    (QP.constant_columns, QP.CONSTANT_COLUMNS_SQL),
    (QP.string_length_profile, QP.STRING_LENGTH_PROFILE_SQL),
    (QP.midnight_audit, QP.MIDNIGHT_AUDIT_SQL),
    (QP.numeric_variance, QP.NUMERIC_VARIANCE_SQL),
    (QP.decision_facts_variants, QP.DECISION_FACTS_VARIANTS_SQL),
    (QP.validate_working_table, QP.VALIDATE_WORKING_TABLE_SQL),
    (QP.distinct_value_preview, QP.DISTINCT_VALUE_PREVIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, small_root, job, sql):
    assert_same_rows(job(spark, small_root), small_root, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_root, job, sql):
    assert_same_rows(job(spark, odd_root), odd_root, sql)


@pytest.mark.parametrize("root_name", ["small_root", "odd_root"])
def test_estimated_screen_is_within_bounds(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    exact = {(r.platform_name, r.column): r for r in QP.screen_working_table(spark, root).collect()}
    approx = QP.screen_working_table_approx(spark, root).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.platform_name, r.column)]
        assert (r.null_count, r.non_null_count, r.dtype) == (e.null_count, e.non_null_count, e.dtype)
        bound = 2 if e.unique_count < 20 else 0.10 * e.unique_count
        assert abs(r.unique_count - e.unique_count) <= bound, (r, e)


def test_key_uniqueness_within_five_percent(spark, odd_root):
    got = {r.platform_name: r for r in QP.key_uniqueness(spark, odd_root).collect()}
    _, exact = duck_rows(
        odd_root,
        r"SELECT regexp_replace(platform_name, ' \(formerly .*\)$', ''), count(*), count(DISTINCT uuid) FROM decisions GROUP BY 1",
    )
    assert len(got) == len(exact)
    for name, total, distinct in exact:
        assert got[name].total_rows == total
        assert abs(got[name].approx_unique_uuids - distinct) <= 0.05 * distinct


def test_table_shape(spark, small_root):
    rows = {r.table_name: r for r in QP.table_shape(spark, small_root).collect()}
    assert set(rows) == set(QP.SHAPE_TABLES)
    _, n = duck_rows(small_root, "SELECT count(*) FROM dump_rows")
    assert rows["dump_rows"].row_count == n[0][0]
    assert rows["dump_rows"].column_count == 38
    assert "application_date:timestamp_ntz" in rows["decisions"].schema
    assert "column_names:array<string>" in rows["dump_files"].schema


def test_trailing_period_keeps_inner_whitespace(spark):
    # Invented free texts for the test.
    df = spark.createDataFrame(
        [("Own review",), ("Own review.",), ("Own review.",), ("x.  ",), ("x  ",), ("Line\n",), ("Line\n.",), (None,), ("",), (".",)],
        "decision_facts string",
    )
    got = sorted(tuple(r) for r in Q.trailing_period_variants(df).collect())
    assert got == [("", 2, 2), ("Line\n", 2, 2), ("Own review", 2, 3)]


def test_constant_columns_long_text_null_and_mixed(spark):
    # Invented rows for the test: one platform under two spellings.
    boilerplate = "Removed after review under the platform's terms of service. " * 3
    df = spark.createDataFrame(
        [
            ("Vidora", boilerplate, None, "a", None),
            ("Vidora", boilerplate, None, None, None),
            ("Natter", "short", None, "a", "2025-02-01 10:00:00"),
            ("Natter (formerly Blurt)", "short", None, "a", "2025-02-01 10:00:00"),
        ],
        "platform_name string, facts string, empty string, mixed string, ts string",
    ).withColumn("ts", F.to_timestamp_ntz("ts"))
    got = {(r.platform_name, r.column): (r.distinct_count, r.is_constant, r.constant_value) for r in Q.constant_columns(df).collect()}
    assert len(got) == 10
    assert got[("Vidora", "facts")] == (1, True, boilerplate)
    assert got[("Vidora", "empty")] == (1, True, None)
    assert got[("Vidora", "mixed")] == (2, False, None)
    assert got[("Natter", "platform_name")] == (2, False, None)
    assert got[("Natter", "facts")] == (1, True, "short")
    assert got[("Natter", "ts")] == (1, True, "2025-02-01 10:00:00")
    assert got[("Vidora", "ts")] == (1, True, None)


def test_duplicate_audit_keeps_null_positions_apart(spark):
    # Invented rows for the test.
    df = spark.createDataFrame(
        [
            ("u1", "Vidora", None, "x", "f1"),
            ("u2", "Vidora", "x", None, "f1"),
            ("u1", "Vidora", None, "x", "f1"),
            ("u1", "Vidora", None, "x", "f2"),
            ("u3", "Vidora", "x", "x", "f1"),
        ],
        "uuid string, platform_name string, a string, b string, dump_file string",
    )
    (row,) = Q.duplicate_audit(df).collect()
    assert (row.total_rows, row.distinct_uuids, row.duplicate_keys, row.duplicate_rows, row.duplicate_content) == (5, 3, 2, 1, 2)


def test_a_row_that_breaks_rules_is_listed_once_with_all_of_them(spark):
    # Made-up decisions: a sound one, one that breaks every rule on its own text, and two copies of an id.
    good, id2 = "00000000-0000-4000-8000-00000000000a", "00000000-0000-4000-8000-00000000000B"
    day = dt.datetime(2025, 12, 31, 23, 59)
    rows = [
        (good, "known", '["DE"]', day, "v2"),
        (good[:-1] + "\n", "other", None, dt.datetime(2024, 12, 31), "v2"),
        (id2, None, "DE,FR", day, "v2"),
        (id2, "known", "de", day, "v1"),
    ]
    names = "uuid string, category string, territorial_scope string, application_date timestamp_ntz, api_version string"
    decisions = spark.createDataFrame(rows, names).withColumn("platform_name", F.lit("P"))
    taxonomy = spark.createDataFrame([("known",)], "original_category string")
    failing = validation.failing_rows(decisions, taxonomy)
    assert failing.columns == [*decisions.columns, "broken_rules"]
    assert sorted(r.broken_rules for r in failing.collect()) == [
        ["malformed_id", "unknown_category", "outside_territory", "outside_year", "wrong_version"],
        ["repeated_id"],
        ["repeated_id", "outside_territory", "wrong_version"],
    ]
    counts = {r.rule: (r.failed_rows, r.failed_pct) for r in validation.rule_counts(decisions, failing).collect()}
    assert counts["repeated_id"] == (2, 50.0) and counts["outside_year"] == (1, 25.0) and len(counts) == 6


def test_exact_screen_and_top_values_read_the_table_once(spark, small_root):
    raw = spark.read.parquet(f"{small_root}/dump_rows.parquet")
    columns = ["category", "automated_decision", "application_date"]
    for job in (Q.screen_columns(raw, columns, exact=True), Q.ranked_values(raw, columns, 5)):
        plan = job._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation [") == 1
