"""Counts and shares over the working table.

Every query aggregates first and applies windows only to the aggregated rows:
a window over raw rows keyed by platform would put a whole platform, possibly a
third of all data, into one task. The aggregations are partial + final, so a
hot platform is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sorlens import defaults
from sorlens.functions import as_day, canonical_platform, month_start, month_text, percent_of


def share_within(counts: DataFrame, keys: Sequence[str], value: str = "count", out: str = "pct") -> DataFrame:
    """Add ``out = value / sum(value) over keys * 100`` to aggregated rows."""
    w = Window.partitionBy(*keys)
    return counts.withColumn(out, percent_of(value, F.sum(value).over(w)))


def top_per_group(df: DataFrame, keys: Sequence[str], by: str, tiebreak: str) -> DataFrame:
    """The row with the largest ``by`` in each group; ties go to the smallest ``tiebreak``."""
    w = Window.partitionBy(*keys).orderBy(F.col(by).desc(), F.col(tiebreak).asc_nulls_first())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def category_distribution(cohort: DataFrame) -> DataFrame:
    """Per platform and stored category: ``count`` and ``pct`` of the platform's rows."""
    counts = cohort.groupBy("platform_name", "category").agg(F.count(F.lit(1)).alias("count"))
    return share_within(counts, ["platform_name"])


def monthly_category_distribution(cohort: DataFrame) -> DataFrame:
    """Per platform, ``YYYY-MM`` month and stored category: ``count`` and ``pct`` of that platform-month."""
    month = month_text("application_date").alias("month")
    counts = cohort.groupBy("platform_name", month, "category").agg(F.count(F.lit(1)).alias("count"))
    return share_within(counts, ["platform_name", "month"])


def detection_decision_crosstab(cohort: DataFrame) -> DataFrame:
    """Per platform: rows by ``automated_detection`` and ``automated_decision`` (nulls are groups).

    ``pct`` is the share of the platform's rows, so a platform's cells sum to
    100. Separates automated flagging of content from automated deciding.
    """
    counts = cohort.groupBy("platform_name", "automated_detection", "automated_decision").agg(
        F.count(F.lit(1)).alias("count")
    )
    return share_within(counts, ["platform_name"])


def top_category(cohort: DataFrame) -> DataFrame:
    """Each platform's most frequent category (ties: smallest label) and its share."""
    top = top_per_group(category_distribution(cohort), ["platform_name"], "count", "category")
    return top.select("platform_name", F.col("category").alias("top_category"), F.col("pct").alias("top_pct"))


def _fully_automated() -> F.Column:
    return F.col("automated_decision") == F.lit(defaults.FULLY_AUTOMATED)


def automation_rate(cohort: DataFrame, keys: Sequence[str] = ("platform_name",)) -> DataFrame:
    """Share of fully automated decisions per group.

    Rows with a null or other decision stay in the denominator. Groups with no
    fully automated row are absent (not 0%), as a share computed per decision
    value and then filtered would leave them out.
    """
    agg = cohort.groupBy(*keys).agg(
        F.count_if(_fully_automated()).alias("count"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return agg.where(F.col("count") > 0).select(
        *keys,
        F.lit(defaults.FULLY_AUTOMATED).alias("automated_decision"),
        "count",
        percent_of("count", "_rows").alias("pct"),
    )


def automation_rate_by_category(cohort: DataFrame) -> DataFrame:
    """As :func:`automation_rate`, per platform and stored category."""
    return automation_rate(cohort, ("platform_name", "category"))


def visibility_distribution(rows: DataFrame) -> DataFrame:
    """Per platform and whole stored visibility text (null is a group): count and share."""
    counts = rows.groupBy("platform_name", "decision_visibility").agg(F.count(F.lit(1)).alias("count"))
    return share_within(counts, ["platform_name"])


def other_visibility_share(
    rows: DataFrame, code: str = defaults.VISIBILITY_OTHER, keys: Sequence[str] = ("platform_name",)
) -> DataFrame:
    """Share of rows with a known visibility whose text contains the catch-all code, per group of ``keys``.

    Null visibility is left out of the denominator; arrays holding several
    codes count as OTHER when one of them is. Groups without OTHER rows are
    absent.
    """
    known = rows.where(F.col("decision_visibility").isNotNull())
    agg = known.groupBy(*keys).agg(
        F.count_if(F.col("decision_visibility").contains(code)).alias("count"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return agg.where(F.col("count") > 0).select(
        *keys,
        F.lit("OTHER").alias("visibility_class"),
        "count",
        percent_of("count", "_rows").alias("pct"),
    )


def monthly_other_visibility_share(rows: DataFrame, code: str = defaults.VISIBILITY_OTHER) -> DataFrame:
    """The catch-all visibility share per platform and ``YYYY-MM`` month of the decision."""
    monthly = rows.withColumn("month", month_text("application_date"))
    return other_visibility_share(monthly, code, ("platform_name", "month"))


def api_version_distribution(decisions: DataFrame) -> DataFrame:
    """Per platform and schema version: count and share of the platform's rows."""
    counts = (
        decisions.withColumn("platform_name", canonical_platform())
        .groupBy("platform_name", "api_version")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return share_within(counts, ["platform_name"])


def date_coverage(decisions: DataFrame) -> DataFrame:
    """Earliest and latest decision date per platform; nulls ignored."""
    return (
        decisions.withColumn("platform_name", canonical_platform())
        .groupBy("platform_name")
        .agg(F.min(as_day()).alias("earliest"), F.max(as_day()).alias("latest"))
    )


def platform_row_counts(decisions: DataFrame) -> DataFrame:
    """Rows per platform plus a grand total row whose platform_name is null."""
    return (
        decisions.select(canonical_platform().alias("platform_name"))
        .rollup("platform_name")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def monthly_row_counts(decisions: DataFrame) -> DataFrame:
    """Rows per lower-case platform and first day of month, all versions."""
    return (
        decisions.select(
            F.lower(canonical_platform()).alias("platform"),
            month_start("application_date").alias("month"),
        )
        .groupBy("platform", "month")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def category_version_counts(decisions: DataFrame) -> DataFrame:
    """Rows per platform, stored category (null is a group) and schema version."""
    return (
        decisions.withColumn("platform_name", canonical_platform())
        .groupBy("platform_name", "category", "api_version")
        .agg(F.count(F.lit(1)).alias("record_count"))
    )
