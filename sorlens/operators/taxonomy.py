"""Category labels across taxonomy versions: harmonization, clusters and drift.

Labels are few (tens), decisions are many. Every query here therefore reduces
the decisions to counts per label first and joins the taxonomy to those counts;
only :func:`harmonize_categories` joins at row level, against a size-checked
broadcast of the taxonomy, so the decisions are never shuffled for it.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sorlens.functions import as_day, canonical_platform, percent_of
from sorlens.operators.lookup import bounded_broadcast, require_unique


def checked_taxonomy(taxonomy: DataFrame) -> DataFrame:
    """The taxonomy, failing if a label occurs twice (a lookup must be many-to-one)."""
    return require_unique(taxonomy, ["original_category"], "taxonomy")


def cluster_lookup(taxonomy: DataFrame) -> DataFrame:
    """``original_category -> super_cluster``, checked and marked for broadcast."""
    pairs = checked_taxonomy(taxonomy).select("original_category", "super_cluster")
    return bounded_broadcast(pairs)


def with_cluster(df: DataFrame, taxonomy: DataFrame, label: str = "category", out: str = "super_cluster") -> DataFrame:
    """Add the cluster of ``label``: exact match on the label alone, else null."""
    lookup = cluster_lookup(taxonomy).withColumnRenamed("super_cluster", out)
    joined = df.join(lookup, df[label] == lookup["original_category"], "left")
    return joined.drop(lookup["original_category"])


def harmonize_categories(decisions: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Every row with ``category_raw``, ``category_harmonized`` and harmonized dates.

    The row count is kept (the lookup is many-to-one); the original columns
    stay. Dates are zoneless, so the UTC reading equals the plain date.
    """
    with_raw = decisions.withColumn("category_raw", F.col("category"))
    out = with_cluster(with_raw, taxonomy, "category", "category_harmonized")
    return out.withColumn("application_date_raw", as_day("application_date")).withColumn(
        "application_date_harmonized", F.to_date(F.col("application_date").cast("timestamp_ntz"))
    )


def label_counts(decisions: DataFrame, *keys: str) -> DataFrame:
    """Rows per canonical platform, the given keys and stored category."""
    return (
        decisions.withColumn("platform_name", canonical_platform())
        .groupBy("platform_name", *keys, "category")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def unmapped_categories(decisions: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Stored labels (null included) that the taxonomy does not map, with row counts."""
    counts = decisions.groupBy("category").agg(F.count(F.lit(1)).alias("record_count"))
    lookup = cluster_lookup(taxonomy)
    return counts.join(lookup, counts["category"] == lookup["original_category"], "left_anti")


def cluster_breakdown(decisions: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Rows per platform, super-cluster (null for unmapped) and schema version."""
    counts = with_cluster(label_counts(decisions, "api_version"), taxonomy)
    return counts.groupBy("platform_name", "super_cluster", "api_version").agg(
        F.sum("rows").cast("bigint").alias("total_records")
    )


def harmonized_distribution(decisions: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Rows per platform and harmonized category, versions pooled."""
    counts = with_cluster(label_counts(decisions), taxonomy, out="category_harmonized")
    return counts.groupBy("platform_name", "category_harmonized").agg(
        F.sum("rows").cast("bigint").alias("record_count")
    )


def category_documentation(decisions: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Per platform, version and stored label: cluster, count, share and totals.

    ``share_pct`` is rounded to 4 decimals half to even; ``distinct_labels``
    counts a null label as one value.
    """
    counts = with_cluster(label_counts(decisions, "api_version"), taxonomy)
    w = Window.partitionBy("platform_name", "api_version")
    total = F.sum("rows").over(w)
    return counts.select(
        "platform_name",
        "api_version",
        F.col("category").alias("category_raw"),
        "super_cluster",
        F.col("rows").alias("record_count"),
        F.bround(percent_of("rows", total), 4).alias("share_pct"),
        total.cast("bigint").alias("total_records"),
        F.count(F.lit(1)).over(w).alias("distinct_labels"),
    )


def taxonomy_usage(taxonomy: DataFrame, decisions: DataFrame, first: str, second: str) -> DataFrame:
    """Every taxonomy row beside whether each of two platforms used its label.

    The two added columns are named after the lower-case platform names and
    hold the label if that platform used it (any version), else null.
    """
    platform = canonical_platform()
    usage = (
        decisions.where(platform.isin(first, second) & F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.bool_or(platform == F.lit(first)).alias("_first"),
            F.bool_or(platform == F.lit(second)).alias("_second"),
        )
    )
    tax = checked_taxonomy(taxonomy)
    joined = tax.join(usage, tax["original_category"] == usage["category"], "left")
    label = F.col("original_category")
    return joined.select(
        "original_category",
        tax["api_version"],
        "mapping_type",
        "super_cluster",
        F.when(F.col("_first"), label).alias(f"{first.lower()}_original_category"),
        F.when(F.col("_second"), label).alias(f"{second.lower()}_original_category"),
    )


def version_anomalies(decisions: DataFrame, rules: DataFrame) -> DataFrame:
    """Per platform and rule: rows whose label occurs in the version the rule flags.

    Every platform gets a row for every rule, 0 when nothing matches. Decisions
    are counted once per platform, label and version; the rules, a parameter
    table of any length, are then laid out per platform and joined to the counts.
    """
    keys = ["platform_name", "category", "api_version"]
    counts = decisions.groupBy(canonical_platform().alias("platform_name"), "category", "api_version").agg(F.count(F.lit(1)).alias("n"))
    pairs = sorted((r["category"], r["api_version"]) for r in rules.select("category", "api_version").distinct().collect())
    cells = F.lit(json.dumps([{"category": category, "api_version": version} for category, version in pairs]))
    listed = F.inline(F.from_json(cells, "array<struct<category string, api_version string>>"))
    every = counts.select("platform_name").distinct().select("platform_name", listed)
    return every.join(counts, keys, "left").select(*keys, F.coalesce("n", F.lit(0)).alias("record_count"))


def super_clusters(taxonomy: DataFrame) -> DataFrame:
    """Distinct super-clusters with the number of labels mapped to each."""
    return taxonomy.groupBy("super_cluster").agg(F.count(F.lit(1)).alias("label_count"))


def distinct_category_counts(decisions: DataFrame) -> DataFrame:
    """Distinct stored labels per platform and version; null counts as one value."""
    labels = label_counts(decisions, "api_version")
    return labels.groupBy("platform_name", "api_version").agg(F.count(F.lit(1)).alias("unique_categories"))


def category_sets_by_version(decisions: DataFrame) -> DataFrame:
    """Per version: the sorted set of non-null labels, its size and whether nulls occur.

    Labels are reduced to distinct (version, label) pairs before they are
    gathered, so a set holds at most the label vocabulary.
    """
    pairs = decisions.groupBy("api_version", "category").agg(F.count(F.lit(1)).alias("_rows"))
    agg = pairs.groupBy("api_version").agg(
        F.sort_array(F.collect_list("category")).alias("categories"),
        F.bool_or(F.col("category").isNull()).alias("has_null"),
    )
    return agg.select(
        "api_version", "categories", F.size("categories").cast("bigint").alias("category_count"), "has_null"
    )


def vocabulary_drift(decisions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every non-null label classified as ``both``, ``v1_only`` or ``v2_only``.

    Platforms are pooled by default; ``by`` classifies within groups instead
    (``platform_name`` is taken in its canonical spelling).
    """
    keys = [canonical_platform().alias(c) if c == "platform_name" else F.col(c) for c in by]
    version = F.col("api_version")
    agg = (
        decisions.where(F.col("category").isNotNull())
        .groupBy(*keys, "category")
        .agg(
            F.coalesce(F.bool_or(version == F.lit("v1")), F.lit(False)).alias("in_v1"),
            F.coalesce(F.bool_or(version == F.lit("v2")), F.lit(False)).alias("in_v2"),
        )
    )
    drift = (
        F.when(F.col("in_v1") & F.col("in_v2"), F.lit("both"))
        .when(F.col("in_v1"), F.lit("v1_only"))
        .when(F.col("in_v2"), F.lit("v2_only"))
    )
    return agg.select(*by, "category", "in_v1", "in_v2", drift.alias("drift_class"))


def vocabulary_sets(drift: DataFrame) -> DataFrame:
    """The labels of each drift class with their number; a class without labels has an empty set."""
    classes = ("both", "v1_only", "v2_only")
    label = [F.when(F.col("drift_class") == F.lit(name), F.col("category")) for name in classes]
    sets = drift.agg(*[F.sort_array(F.collect_list(c)).alias(name) for name, c in zip(classes, label)])
    rows = sets.select(F.inline(F.array(*[F.struct(F.lit(name).alias("drift_class"), F.col(name).alias("labels")) for name in classes])))
    return rows.select("drift_class", F.size("labels").cast("bigint").alias("label_count"), "labels")


def platform_overlap(decisions: DataFrame, first: str, second: str) -> DataFrame:
    """Labels used by both of two platforms or by one only, with each one's rows."""
    platform = canonical_platform()
    agg = (
        decisions.where(platform.isin(first, second) & F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.count_if(platform == F.lit(first)).alias("first_rows"),
            F.count_if(platform == F.lit(second)).alias("second_rows"),
        )
    )
    used_by = (
        F.when((F.col("first_rows") > 0) & (F.col("second_rows") > 0), F.lit("both"))
        .when(F.col("first_rows") > 0, F.lit(first))
        .otherwise(F.lit(second))
    )
    return agg.select("category", used_by.alias("used_by"), "first_rows", "second_rows")
