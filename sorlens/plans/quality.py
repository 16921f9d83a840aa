"""Data-quality jobs: column screens, null and empty profiles, duplicates, top values.

Reference SQL for DuckDB follows each job; for the wide per-column reports it
is generated from the column lists below, one UNION ALL branch per column.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sorlens import defaults
from sorlens.operators import prepare, validation
from sorlens.operators import quality as Q
from sorlens.plans.analysis import PLATFORM_SQL
from sorlens.schema import RAW_ROWS_SCHEMA, WORKING_TABLE_SCHEMA
from sorlens.session import materialize, new_run_dir
from sorlens.sources.tables import (
    ANOMALY_RULES,
    ARCHIVE_MEMBERS,
    ARCHIVE_ROWS,
    AUDIENCE,
    DECISIONS,
    DUMP_FILES,
    RAW_ROWS,
    TAXONOMY,
    read_table,
)

RAW_COLUMNS = [f.name for f in RAW_ROWS_SCHEMA.fields]
RAW_TEXT_COLUMNS = [f.name for f in RAW_ROWS_SCHEMA.fields if f.dataType.simpleString() == "string"]
RAW_TIME_COLUMNS = [f.name for f in RAW_ROWS_SCHEMA.fields if f.dataType.simpleString() == "timestamp_ntz"]
WORKING_TABLE_COLUMNS = [f.name for f in WORKING_TABLE_SCHEMA.fields]

# Raw columns ranked by the top-values report, and how many ranks it keeps.
TOP_VALUE_COLUMNS = (
    "decision_ground",
    "automated_detection",
    "automated_decision",
    "category",
    "decision_visibility",
    "decision_account",
    "territorial_scope",
    "source_type",
    "content_type",
)
TOP_VALUE_RANKS = 10
TOP_SCOPE_RANKS = 5

# Categorical working-table columns whose domains are listed.
DOMAIN_COLUMNS = (
    "category",
    "content_type",
    "automated_detection",
    "automated_decision",
    "platform_name",
    "decision_visibility",
    "api_version",
)

# Tables whose shape is recorded.
SHAPE_TABLES = (RAW_ROWS, DUMP_FILES, DECISIONS, ARCHIVE_ROWS, ARCHIVE_MEMBERS, TAXONOMY, AUDIENCE, ANOMALY_RULES)

PREVIEW_SIZE = 20


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RAW_ROWS)


def _decisions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DECISIONS)


def _q(name: str) -> str:
    return '"' + name + '"'


def _union(branches: list[str]) -> str:
    return "\nUNION ALL\n".join(branches)


def _null_report_sql(source: str, columns: list[str]) -> str:
    counts = ", ".join(f"count_if({_q(c)} IS NULL) AS n{i}" for i, c in enumerate(columns))
    head = f"WITH a AS (SELECT {PLATFORM_SQL} AS platform_name, count(*) AS n, {counts} FROM ({source}) GROUP BY 1)\n"
    return head + _union(
        [f"SELECT platform_name, '{c}' AS \"column\", n{i} AS null_count, n{i} / n * 100 AS null_pct FROM a" for i, c in enumerate(columns)]
    )


def _position(columns) -> Column:
    """Place of the name in ``column`` among ``columns``, to sort a report in table order."""
    return F.array_position(F.array(*map(F.lit, columns)), F.col("column"))


def null_report(spark: SparkSession, root: str) -> DataFrame:
    """Null counts and shares of every raw dump column, per platform."""
    return Q.null_report(_raw(spark, root)).orderBy("platform_name", _position(RAW_COLUMNS))


NULL_REPORT_SQL = _null_report_sql("SELECT * FROM dump_rows", RAW_COLUMNS)


def filtered_null_report(spark: SparkSession, root: str) -> DataFrame:
    """The null report of the nine working columns after the territory and date filters."""
    raw = _raw(spark, root)
    kept = prepare.filter_date_range(prepare.filter_territory(raw))
    return Q.null_report(kept, list(defaults.WORKING_COLUMNS)).orderBy("platform_name", _position(defaults.WORKING_COLUMNS))


FILTERED_NULL_REPORT_SQL = _null_report_sql(
    "SELECT * FROM dump_rows WHERE contains(territorial_scope, 'DE') "
    "AND CAST(application_date AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'",
    list(defaults.WORKING_COLUMNS),
)


def screen_working_table(spark: SparkSession, root: str) -> DataFrame:
    """Exact per-platform column screen of the working table, written as a report table."""
    profile = Q.screen_columns(_decisions(spark, root), WORKING_TABLE_COLUMNS, exact=True)
    path = os.path.join(new_run_dir(spark, "screen"), "profile")
    profile.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).orderBy("platform_name", "column")


def _screen_sql() -> str:
    aggs = []
    for i, c in enumerate(WORKING_TABLE_COLUMNS):
        aggs.append(f"count_if({c} IS NULL) AS n{i}")
        aggs.append(f"count(DISTINCT {c}) + CAST(count_if({c} IS NULL) > 0 AS INTEGER) AS u{i}")
    types = {f.name: f.dataType.simpleString() for f in WORKING_TABLE_SCHEMA.fields}
    head = f"WITH a AS (SELECT {PLATFORM_SQL} AS platform_name, count(*) AS n, {', '.join(aggs)} FROM decisions GROUP BY 1)\n"
    return head + _union(
        [
            f"SELECT platform_name, '{c}' AS \"column\", '{types[c]}' AS dtype, n{i} AS null_count, "
            f"n{i} / n * 100 AS null_pct, n - n{i} AS non_null_count, u{i} AS unique_count, "
            f"u{i} / n * 100 AS unique_pct, CAST(NULL AS DOUBLE) AS variance FROM a"
            for i, c in enumerate(WORKING_TABLE_COLUMNS)
        ]
    )


SCREEN_WORKING_TABLE_SQL = _screen_sql()


def screen_working_table_approx(spark: SparkSession, root: str) -> DataFrame:
    """The per-platform column screen with estimated distinct counts."""
    return Q.screen_columns(_decisions(spark, root), WORKING_TABLE_COLUMNS, exact=False).orderBy(
        "platform_name", "column"
    )


def key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct decision ids against rows, per platform."""
    return Q.key_uniqueness(_decisions(spark, root)).orderBy("platform_name")


def duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated ids, whole rows and re-published copies per platform."""
    return Q.duplicate_audit(_raw(spark, root)).orderBy("platform_name")


DUPLICATE_AUDIT_SQL = f"""
WITH r AS (SELECT {PLATFORM_SQL} AS p, * FROM dump_rows),
t AS (SELECT p, count(*) AS n, count(DISTINCT uuid) AS du FROM r GROUP BY p),
dr AS (SELECT p, count(*) AS k FROM (SELECT DISTINCT * FROM r) GROUP BY p),
dc AS (SELECT p, count(*) AS k FROM (SELECT DISTINCT * EXCLUDE (dump_file) FROM r) GROUP BY p)
SELECT t.p AS platform_name, n AS total_rows, du AS distinct_uuids, n - du AS duplicate_keys,
       n - dr.k AS duplicate_rows, n - dc.k AS duplicate_content
FROM t JOIN dr ON t.p = dr.p JOIN dc ON t.p = dc.p
"""


def column_domains(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stored values of the categorical working-table columns, with rows."""
    return Q.value_counts(_decisions(spark, root), DOMAIN_COLUMNS).orderBy("column", F.asc_nulls_first("value"))


COLUMN_DOMAINS_SQL = _union(
    [f"SELECT '{c}' AS \"column\", {c} AS value, count(*) AS rows FROM decisions GROUP BY {c}" for c in DOMAIN_COLUMNS]
)


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns and typed schema of every input table."""
    shapes = [Q.table_shape(name, read_table(spark, root, name)) for name in SHAPE_TABLES]
    out = shapes[0]
    for s in shapes[1:]:
        out = out.unionByName(s)
    return out


def top_values(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent values of the key raw columns per platform."""
    return Q.ranked_values(_raw(spark, root), TOP_VALUE_COLUMNS, TOP_VALUE_RANKS).orderBy(
        "platform_name", "column", "rank"
    )


def _ranked_sql(columns, ranks: int, value_name: str, with_column: bool) -> str:
    long = _union([f"SELECT {PLATFORM_SQL} AS platform_name, '{c}' AS col, {c} AS value FROM dump_rows" for c in columns])
    col = "col AS \"column\", " if with_column else ""
    return f"""
WITH l AS ({long}),
t AS (SELECT {PLATFORM_SQL} AS platform_name, count(*) AS n FROM dump_rows GROUP BY 1),
c AS (SELECT platform_name, col, value, count(*) AS k FROM l GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY platform_name, col ORDER BY k DESC, value ASC NULLS FIRST) AS rk FROM c)
SELECT r.platform_name, {col}CAST(rk AS INTEGER) AS rank, value AS {value_name}, k AS count, k / n * 100 AS pct
FROM r JOIN t ON r.platform_name = t.platform_name WHERE rk <= {ranks}
"""


TOP_VALUES_SQL = _ranked_sql(TOP_VALUE_COLUMNS, TOP_VALUE_RANKS, "value", True)


def top_territorial_scopes(spark: SparkSession, root: str) -> DataFrame:
    """The five most frequent stored territorial scopes per platform."""
    ranked = Q.ranked_values(_raw(spark, root), ["territorial_scope"], TOP_SCOPE_RANKS)
    return ranked.select(
        "platform_name", "rank", F.col("value").alias("territorial_scope"), "count", "pct"
    ).orderBy("platform_name", "rank")


TOP_TERRITORIAL_SCOPES_SQL = _ranked_sql(["territorial_scope"], TOP_SCOPE_RANKS, "territorial_scope", False)


def null_empty_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null and empty-string counts per raw column and platform, flagging all-null columns."""
    return Q.null_empty_profile(_raw(spark, root)).orderBy("platform_name")


def _null_empty_sql() -> str:
    aggs = []
    for i, c in enumerate(RAW_COLUMNS):
        aggs.append(f"count_if({c} IS NULL) AS n{i}")
        aggs.append(f"coalesce(count_if({c} = ''), 0) AS e{i}" if c in RAW_TEXT_COLUMNS else f"0 AS e{i}")
    head = f"WITH a AS (SELECT {PLATFORM_SQL} AS platform_name, count(*) AS n, {', '.join(aggs)} FROM dump_rows GROUP BY 1)\n"
    return head + _union(
        [
            f"SELECT platform_name, '{c}' AS \"column\", n{i} AS null_count, e{i} AS empty_count, n{i} = n AS all_null FROM a"
            for i, c in enumerate(RAW_COLUMNS)
        ]
    )


NULL_EMPTY_PROFILE_SQL = _null_empty_sql()


def constant_columns(spark: SparkSession, root: str) -> DataFrame:
    """Cardinality of every raw column per platform, with the value of single-valued ones."""
    return Q.constant_columns(_raw(spark, root)).orderBy("platform_name", "column")


def _constant_sql() -> str:
    aggs = []
    for i, c in enumerate(RAW_COLUMNS):
        aggs.append(f"count(DISTINCT {c}) + CAST(count_if({c} IS NULL) > 0 AS INTEGER) AS d{i}")
        shown = f"strftime(min({c}), '%Y-%m-%d %H:%M:%S')" if c in RAW_TIME_COLUMNS else f"CAST(min({c}) AS VARCHAR)"
        aggs.append(f"{shown} AS v{i}")
    head = f"WITH a AS (SELECT {PLATFORM_SQL} AS platform_name, {', '.join(aggs)} FROM dump_rows GROUP BY 1)\n"
    return head + _union(
        [
            f"SELECT platform_name, '{c}' AS \"column\", d{i} AS distinct_count, d{i} = 1 AS is_constant, "
            f"CASE WHEN d{i} = 1 THEN v{i} END AS constant_value FROM a"
            for i, c in enumerate(RAW_COLUMNS)
        ]
    )


CONSTANT_COLUMNS_SQL = _constant_sql()


def string_length_profile(spark: SparkSession, root: str) -> DataFrame:
    """Shortest and longest value of each raw text column, platforms pooled."""
    return Q.string_length_profile(_raw(spark, root))


STRING_LENGTH_PROFILE_SQL = _union(
    [
        f"SELECT '{c}' AS \"column\", count({c}) AS non_null, min(length({c})) AS len_min, max(length({c})) AS len_max FROM dump_rows"
        for c in RAW_TEXT_COLUMNS
    ]
)


def midnight_audit(spark: SparkSession, root: str) -> DataFrame:
    """Decision and content timestamps that carry a time of day, per platform."""
    return Q.midnight_audit(_raw(spark, root)).orderBy("platform_name", "column")


MIDNIGHT_AUDIT_SQL = _union(
    [
        f"SELECT {PLATFORM_SQL} AS platform_name, '{c}' AS \"column\", count({c}) AS non_null, "
        f"count_if({c} <> CAST(CAST({c} AS DATE) AS TIMESTAMP)) AS with_time, "
        f"count_if({c} <> CAST(CAST({c} AS DATE) AS TIMESTAMP)) / nullif(count({c}), 0) * 100 AS with_time_pct "
        f"FROM dump_rows GROUP BY 1"
        for c in ("application_date", "content_date")
    ]
)


def numeric_variance(spark: SparkSession, root: str) -> DataFrame:
    """Sample variance of every numeric column of lineitem; null for other columns."""
    return Q.numeric_variance(read_table(spark, root, "lineitem"))


# Lineitem columns in table order; the first eight are numeric.
_LINEITEM_COLUMNS = [
    ("l_orderkey", True),
    ("l_partkey", True),
    ("l_suppkey", True),
    ("l_linenumber", True),
    ("l_quantity", True),
    ("l_extendedprice", True),
    ("l_discount", True),
    ("l_tax", True),
    ("l_returnflag", False),
    ("l_linestatus", False),
    ("l_shipdate", False),
]

NUMERIC_VARIANCE_SQL = _union(
    [
        f"SELECT '{c}' AS \"column\", var_samp(CAST({c} AS DOUBLE)) AS variance FROM lineitem"
        if numeric
        else f"SELECT '{c}' AS \"column\", CAST(NULL AS DOUBLE) AS variance"
        for c, numeric in _LINEITEM_COLUMNS
    ]
)


def decision_facts_variants(spark: SparkSession, root: str) -> DataFrame:
    """Decision-facts texts that differ only by a trailing period."""
    return Q.trailing_period_variants(_raw(spark, root)).orderBy("normalized_text")


DECISION_FACTS_VARIANTS_SQL = """
WITH v AS (
  SELECT decision_facts AS t,
         CASE WHEN ends_with(decision_facts, '.') THEN substr(decision_facts, 1, length(decision_facts) - 1)
              ELSE decision_facts END AS normalized
  FROM dump_rows WHERE decision_facts IS NOT NULL
)
SELECT normalized AS normalized_text, count(DISTINCT t) AS variants, count(*) AS rows
FROM v GROUP BY normalized HAVING count(DISTINCT t) >= 2
"""


def distinct_value_preview(spark: SparkSession, root: str) -> DataFrame:
    """The twenty smallest distinct category labels, with their positions."""
    return Q.first_distinct_values(_decisions(spark, root), "category", PREVIEW_SIZE).orderBy("position")


DISTINCT_VALUE_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY category) AS INTEGER) AS position, category
FROM (SELECT DISTINCT category FROM decisions WHERE category IS NOT NULL ORDER BY category LIMIT 20)
"""


def validate_working_table(spark: SparkSession, root: str) -> DataFrame:
    """Check every working-table row against the data dictionary and the preparation rules.

    Rows that break a rule are written once each, with all rules they break,
    as a table of their own; the working table is only read. Returns the
    failing rows per platform and rule.
    """
    decisions = _decisions(spark, root)
    failing = materialize(validation.failing_rows(decisions, read_table(spark, root, TAXONOMY)), "failing_rows")
    return validation.rule_counts(decisions, failing).orderBy("platform_name", "rule")


VALIDATE_WORKING_TABLE_SQL = f"""
WITH r AS (
  SELECT {PLATFORM_SQL} AS platform_name,
         {{'malformed_id': NOT regexp_full_match(uuid, '[0-9a-fA-F]{{8}}(-[0-9a-fA-F]{{4}}){{3}}-[0-9a-fA-F]{{12}}'),
          'repeated_id': count(*) OVER (PARTITION BY uuid) > 1,
          'unknown_category': category IS NOT NULL AND category NOT IN (SELECT original_category FROM taxonomy),
          'outside_territory': NOT coalesce(contains(territorial_scope, 'DE'), false),
          'outside_year': year(application_date) <> 2025,
          'wrong_version': api_version <> CASE WHEN application_date < DATE '2025-07-01' THEN 'v1' ELSE 'v2' END}} AS broken
  FROM decisions
), u AS (""" + " UNION ALL ".join(f"SELECT platform_name, '{rule}' AS rule, broken.{rule} AS failed FROM r" for rule in validation.RULES) + """)
SELECT platform_name, rule, count_if(failed) AS failed_rows, count_if(failed) / count(*) * 100 AS failed_pct FROM u GROUP BY ALL
"""
