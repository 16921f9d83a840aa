"""Preparation and dump-tree jobs against their reference SQL, and their writes."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from sorlens import defaults
from sorlens.operators import prepare


# Raw rows made up for the tests below: (id, scope, date, platform), two of them copies.
RAW = [
    ("a", '["DE"]', dt.datetime(2025, 12, 31, 23, 30), "Vidora"),
    ("b", "AT,DE", dt.datetime(2025, 6, 30, 12), "Vidora (formerly Clipz)"),
    ("b", "AT,DE", dt.datetime(2025, 6, 30, 12), "Vidora (formerly Clipz)"),
    ("c", "DE", dt.datetime(2024, 12, 31, 23, 59), "Vidora"),
    ("d", "DE", None, "Vidora"),
    ("e", None, dt.datetime(2025, 3, 1), "Vidora"),
    ("f", "de", dt.datetime(2025, 3, 1), "Natter"),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = spark.createDataFrame(RAW, "uuid string, territorial_scope string, application_date timestamp_ntz, platform_name string")
    others = [c for c in defaults.WORKING_COLUMNS if c not in rows.columns]
    return rows.select("*", *[F.lit(None).cast("string").alias(c) for c in others], F.lit(1).alias("extra"))


def test_working_table_keeps_the_last_day_copies_and_one_spelling(raw):
    table = prepare.prepare_working_table(raw)
    assert table.columns == list(defaults.WORKING_TABLE_COLUMNS)
    got = sorted((r.uuid, r.platform_name, r.api_version) for r in table.collect())
    assert got == [("a", "Vidora", "v2"), ("b", "Vidora", "v1"), ("b", "Vidora", "v1")]


def test_a_missing_working_column_is_named(raw):
    with pytest.raises(ValueError, match="category,content_type"):
        prepare.prepare_working_table(raw.drop("category", "content_type"))
    with pytest.raises(ValueError, match="api_version"):
        prepare.analysis_cohort(raw)
