"""Plan checks: filters reach the Parquet scan and only the needed columns are read."""

from __future__ import annotations

import os

from sorlens.operators import prepare
from sorlens.plans import analysis as A


def _scans(df) -> list[dict[str, str]]:
    """Metadata of every file scan in the physical plan (before adaptive re-planning)."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    out = []
    for i in range(leaves.size()):
        meta = leaves.apply(i).metadata()
        if meta.contains("PushedFilters"):
            out.append({k: meta.get(k).get() for k in ("PushedFilters", "ReadSchema", "Location")})
    return out


def test_preparation_pushes_territory_and_window_and_prunes(spark, small_root):
    raw = spark.read.parquet(os.path.join(small_root, "dump_rows.parquet"))
    (scan,) = _scans(prepare.prepare_working_table(raw))
    assert "StringContains(territorial_scope,DE)" in scan["PushedFilters"]
    assert "GreaterThanOrEqual(application_date" in scan["PushedFilters"]
    assert "LessThan(application_date" in scan["PushedFilters"]
    assert "decision_facts" not in scan["ReadSchema"] and "dump_file" not in scan["ReadSchema"]


def test_month_filter_reaches_the_scan(spark, small_root):
    scans = _scans(A.monthly_automation_rate(spark, small_root))
    (scan,) = [s for s in scans if "decisions" in s["Location"]]
    assert "EqualTo(api_version,v1)" in scan["PushedFilters"]
    assert "GreaterThanOrEqual(application_date" in scan["PushedFilters"]
    assert scan["ReadSchema"].count(":") == 5


def _plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_taxonomy_lookup_is_broadcast_and_rows_are_not_shuffled(spark, small_root):
    from sorlens.operators import taxonomy as T

    decisions = spark.read.parquet(os.path.join(small_root, "decisions.parquet"))
    taxonomy = spark.read.parquet(os.path.join(small_root, "taxonomy.parquet"))
    plan = _plan(T.harmonize_categories(decisions, taxonomy))
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_audience_figures_are_broadcast(spark, small_root):
    plan = _plan(A.monthly_intensity(spark, small_root))
    assert "BroadcastHashJoin" in plan
