"""Row-level checks of the working table against its data dictionary and preparation rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sorlens.functions import canonical_platform, in_window, percent_of, scope_covers, version_tag
from sorlens.operators.lookup import bounded_broadcast
from sorlens.session import materialize

UUID_PATTERN = r"\A[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\z"

RULES = ("malformed_id", "repeated_id", "unknown_category", "outside_territory", "outside_year", "wrong_version")


def _fails(condition: Column) -> Column:
    """True where ``condition`` is not true, null included."""
    return ~F.coalesce(condition, F.lit(False))


def failing_rows(decisions: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Each row that breaks a rule, once and as stored, with all rules it breaks as ``broken_rules``.

    ``repeated_id`` marks every row whose id occurs more than once in the table,
    ``unknown_category`` a category that the taxonomy lacks; the other rules
    look at the row alone. The repeated ids are written once, as their size is
    checked before they are joined. They and the taxonomy are broadcast when
    they are few; otherwise the rows are joined by a shuffle.
    """
    repeated = decisions.groupBy("uuid").agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
    repeated = materialize(repeated, "repeated-ids")
    known = taxonomy.select(F.col("original_category").alias("category"), F.lit(True).alias("_known")).distinct()
    rows = decisions.join(bounded_broadcast(repeated), "uuid", "left").join(bounded_broadcast(known), "category", "left")
    broken = {
        "malformed_id": _fails(F.col("uuid").rlike(UUID_PATTERN)),
        "repeated_id": F.col("_copies").isNotNull(),
        "unknown_category": F.col("category").isNotNull() & F.col("_known").isNull(),
        "outside_territory": _fails(scope_covers()),
        "outside_year": _fails(in_window()),
        "wrong_version": _fails(F.col("api_version") == version_tag()),
    }
    names = F.array_compact(F.array(*[F.when(broken[rule], F.lit(rule)) for rule in RULES]))
    return rows.select(*decisions.columns, names.alias("broken_rules")).where(F.size("broken_rules") > 0)


def rule_counts(decisions: DataFrame, failing: DataFrame) -> DataFrame:
    """Failing rows per platform and rule, with their share of the platform's rows; zeros included."""
    platform = canonical_platform().alias("platform_name")
    totals = decisions.groupBy(platform).agg(F.count(F.lit(1)).alias("_rows"))
    pairs = totals.select("*", F.explode(F.array(*map(F.lit, RULES))).alias("rule"))
    failed = failing.select(platform, F.explode("broken_rules").alias("rule")).groupBy("platform_name", "rule").agg(F.count(F.lit(1)).alias("_failed"))
    counted = pairs.join(failed, ["platform_name", "rule"], "left").withColumn("failed_rows", F.coalesce("_failed", F.lit(0)).cast("bigint"))
    return counted.select("platform_name", "rule", "failed_rows", percent_of("failed_rows", "_rows").alias("failed_pct"))
