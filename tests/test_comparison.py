"""Platform comparison jobs against their reference SQL, and rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sqlcompare import assert_same_rows
from sorlens.operators import comparison as O
from sorlens.plans import comparison as C
from sorlens.session import new_run_dir
from sorlens.sources.sinks import path_exists
from sorlens.sources.tables import read_platform_inputs, read_table

CASES = [
    (C.category_share_deviation, C.CATEGORY_SHARE_DEVIATION_SQL),
    (C.civic_discourse_timeline, C.CIVIC_DISCOURSE_TIMELINE_SQL),
    (C.comparison_by_decision_ground, C.COMPARISON_BY_DECISION_GROUND_SQL),
    (C.reporting_delay, C.REPORTING_DELAY_SQL),
    (C.full_year_intensity, C.FULL_YEAR_INTENSITY_SQL),
    (C.schema_transition_report, C.SCHEMA_TRANSITION_REPORT_SQL),
    (C.automation_at_equal_category_mix, C.AUTOMATION_AT_EQUAL_CATEGORY_MIX_SQL),
    (C.volume_by_territorial_reach, C.VOLUME_BY_TERRITORIAL_REACH_SQL),
    (C.response_by_source, C.RESPONSE_BY_SOURCE_SQL),
    (C.duplicate_sensitivity, C.DUPLICATE_SENSITIVITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, small_root, job, sql):
    assert assert_same_rows(job(spark, small_root), small_root, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_root, job, sql):
    assert_same_rows(job(spark, odd_root), odd_root, sql)


# The decisions below are made up for the tests.


def test_delay_quantiles_are_exact_and_leave_out_rows_without_a_submission(spark):
    decided = dt.datetime(2025, 1, 30, 23, 59)
    delays = [-1, 0, 0, 2, 40, None]
    rows = [("Vidora (formerly Clipz)", decided, None if d is None else decided + dt.timedelta(days=d)) for d in delays]
    table = spark.createDataFrame(rows, "platform_name string, application_date timestamp_ntz, created_at timestamp_ntz")
    assert [tuple(r) for r in O.reporting_delay(table).collect()] == [("Vidora", "2025-01", 6, 1, 0, 40, 40, 40.0)]
    unsent = O.reporting_delay(table.where("created_at is null")).collect()
    assert [tuple(r) for r in unsent] == [("Vidora", "2025-01", 1, 1, None, None, None, None)]


def test_category_that_appears_or_vanishes_counts_as_a_share_of_zero(spark):
    days = {"a": ["2025-01-03", "2025-01-31"], "b": ["2025-02-01"], "c": ["2025-03-01"]}
    rows = [("P", c, dt.datetime.fromisoformat(d)) for c, ds in days.items() for d in ds] + [("Q", "a", dt.datetime(2025, 1, 1))]
    cohort = spark.createDataFrame(rows, "platform_name string, category string, application_date timestamp_ntz")
    got = sorted(tuple(r) for r in O.category_share_deviation(cohort).collect())
    assert got == [("P", "a", 100.0, 0.0, -100.0, -100.0), ("P", "b", 0.0, 100.0, 100.0, None)]


def test_full_year_takes_figures_from_mappings(spark, small_root):
    figures = {"Vidora": {"2025-03": 1_000_000, "2025-08": 7}}
    got = C.full_year_intensity(spark, small_root, figures, {"Vidora": {"2025-03": 7, "2025-08": 0}}).collect()
    assert [(r.month, r.amar) for r in got] == [("2025-03", 1_000_000), ("2025-08", 0)]
    assert got[0].intensity_rate == got[0].raw_count and got[1].intensity_rate is None


def test_report_over_one_input_per_platform(spark, small_root):
    decisions = read_table(spark, small_root, "decisions")
    inputs = {}
    for name in ("Vidora", "Natter"):
        inputs[name] = new_run_dir(spark, "input")
        decisions.where(F.col("platform_name").startswith(name)).drop("platform_name").write.parquet(inputs[name])
    report = C.platform_comparison_report(spark, inputs, read_table(spark, small_root, "audience"))
    sql = f"SELECT * FROM ({C.PLATFORM_COMPARISON_REPORT_SQL}) WHERE platform_name IN ('Vidora', 'Natter')"
    assert assert_same_rows(report, small_root, sql) == 2
    with pytest.raises(FileNotFoundError, match="Pixtrail"):
        read_platform_inputs(spark, inputs | {"Pixtrail": new_run_dir(spark, "absent")})
    untagged = new_run_dir(spark, "untagged")
    spark.range(1).write.parquet(untagged)
    with pytest.raises(ValueError, match="Pixtrail"):
        read_platform_inputs(spark, inputs | {"Pixtrail": untagged})


def test_missing_inputs_are_skipped_with_a_warning(spark, tiny_root):
    path, absent = new_run_dir(spark, "input"), new_run_dir(spark, "absent")
    read_table(spark, tiny_root, "decisions").drop("platform_name").write.parquet(path)
    with pytest.warns(UserWarning, match="Pixtrail"):
        rows = read_platform_inputs(spark, {"Vidora": path, "Pixtrail": absent}, on_missing="skip")
    assert rows.count() == spark.read.parquet(path).count() and [r[0] for r in rows.select("platform_name").distinct().collect()] == ["Vidora"]
    with pytest.warns(UserWarning, match="Pixtrail"):
        assert C.monthly_counts_of_inputs(spark, {"Pixtrail": absent}, absent + "-counts").count() == 0
    assert not path_exists(spark, absent + "-counts")
