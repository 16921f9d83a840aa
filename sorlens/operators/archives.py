"""Zipped CSV archives: typed rows, member accounting and the content-date audit.

The audit tests, per platform, whether a decision's content date equals its
application date for Germany-scoped 2025 decisions. Its counts are one
aggregation with a conditional count per status, keyed by platform or by
archive; the partial results per archive add up to the platform totals.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sorlens import defaults
from sorlens.functions import parse_day_text, percent_of, scope_covers
from sorlens.operators.lookup import bounded_broadcast

# Archives marked for a broadcast semi-join when at most this many are chosen.
MAX_BROADCAST_ARCHIVES = 200_000


def platform_of(path_col: str = "archive_path") -> Column:
    """The platform slug: the first segment of the archive path."""
    return F.split(F.col(path_col), "/").getItem(0)


def is_csv_member(name_col: str = "member_name") -> Column:
    """Members read as CSV end with ``.csv.zip`` or ``.csv`` (case-sensitive)."""
    c = F.col(name_col)
    out = F.lit(False)
    for suffix in defaults.CSV_MEMBER_SUFFIXES:
        out = out | c.endswith(suffix)
    return out


def typed_rows(rows: DataFrame) -> DataFrame:
    """Archive rows of CSV members with typed dates, keeping the raw date texts."""
    return rows.where(is_csv_member()).select(
        platform_of().alias("platform"),
        "archive_path",
        "member_name",
        F.col("record_no").cast("bigint").alias("record_no"),
        "uuid",
        parse_day_text("content_date").alias("content_date"),
        parse_day_text("application_date").alias("application_date"),
        F.col("content_date").alias("raw_content_date"),
        F.col("application_date").alias("raw_application_date"),
        "territorial_scope",
    )


def member_manifest(members: DataFrame, rows: DataFrame) -> DataFrame:
    """Every member with its kind (``csv`` or ``skipped``) and data lines read from it."""
    counts = rows.groupBy("archive_path", "member_name").agg(F.count(F.lit(1)).alias("_n"))
    joined = members.join(counts, ["archive_path", "member_name"], "left")
    csv = is_csv_member()
    return joined.select(
        "archive_path",
        "member_name",
        "member_bytes",
        F.when(csv, F.lit("csv")).otherwise(F.lit("skipped")).alias("kind"),
        F.when(csv, F.coalesce(F.col("_n"), F.lit(0))).cast("bigint").alias("data_rows"),
    )


def status_column(
    code: str = defaults.TERRITORY,
    start: dt.date = defaults.WINDOW_START,
    end: dt.date = defaults.WINDOW_END,
) -> Column:
    """Audit status of a typed row: ``null``, ``equal`` or ``different``; null when out of scope.

    In scope: the scope text contains ``code`` and the application date is
    valid and within ``start..end``.
    """
    in_scope = scope_covers("territorial_scope", code) & F.col("application_date").between(F.lit(start), F.lit(end))
    status = (
        F.when(F.col("content_date").isNull(), F.lit("null"))
        .when(F.col("content_date") == F.col("application_date"), F.lit("equal"))
        .otherwise(F.lit("different"))
    )
    return F.when(in_scope, status)


def audit_status(
    typed: DataFrame,
    code: str = defaults.TERRITORY,
    start: dt.date = defaults.WINDOW_START,
    end: dt.date = defaults.WINDOW_END,
) -> DataFrame:
    """In-scope typed rows with their ``status``."""
    return typed.withColumn("status", status_column(code, start, end)).where(F.col("status").isNotNull())


def _status_counts(scoped: DataFrame, keys: Sequence[str]) -> DataFrame:
    s = F.col("status")
    return scoped.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(s == F.lit("null")).alias("null"),
        F.count_if(s == F.lit("equal")).alias("equal"),
        F.count_if(s == F.lit("different")).alias("different"),
    )


def with_shares(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Status counts (nulls as 0) with their shares of ``total``; shares are 0.0 when it is 0."""
    zero = F.lit(0).cast("bigint")
    cols = {c: F.coalesce(F.col(c), zero).alias(c) for c in ("total", "null", "equal", "different")}
    base = counts.select(*keys, *cols.values())
    return base.select(
        *keys,
        "total",
        "null",
        "equal",
        "different",
        F.coalesce(percent_of("null", "total"), F.lit(0.0)).alias("null_pct"),
        F.coalesce(percent_of("equal", "total"), F.lit(0.0)).alias("equal_pct"),
        F.coalesce(percent_of("different", "total"), F.lit(0.0)).alias("diff_pct"),
    )


def content_date_audit(typed: DataFrame, platforms: DataFrame | None = None) -> DataFrame:
    """Per platform: in-scope rows and their status counts and shares.

    ``platforms`` (a ``platform`` column) lists platforms that must appear even
    without in-scope rows, with zeros; without it, platforms with rows appear.
    """
    counts = _status_counts(audit_status(typed), ["platform"])
    if platforms is not None:
        counts = platforms.select("platform").distinct().join(counts, "platform", "left")
    return with_shares(counts, ["platform"])


def content_date_audit_by_archive(typed: DataFrame, archives: DataFrame) -> DataFrame:
    """Per archive of ``archives`` (an ``archive_path`` column): status counts and shares."""
    counts = _status_counts(audit_status(typed), ["archive_path"])
    listed = archives.select("archive_path").distinct()
    joined = listed.join(counts, "archive_path", "left").withColumn("platform", platform_of())
    return with_shares(joined, ["archive_path", "platform"])


# Order-preserving buckets of the seeded archive hash used to pick the sample.
SAMPLE_HASH_BUCKET_BITS = 10


def sample_archives(archives: DataFrame, seed: int = defaults.SAMPLE_SEED) -> DataFrame:
    """A repeatable half of each platform's archives: exactly ``max(1, n div 2)`` of them.

    Archives are ordered within their platform by a seeded hash of the path
    (ties by path) and the first ``max(1, n div 2)`` are taken, so the choice is
    the same on every run and needs no driver-side random generator. No
    platform's archive list is ranked in one task: the hash is cut into
    ``2**SAMPLE_HASH_BUCKET_BITS`` order-preserving buckets, a small table of
    bucket sizes shows which buckets lie wholly inside the sample, and only
    the one bucket per platform that straddles the cut is ranked.
    Returns ``platform``, ``archive_path``, ``archives_total`` and ``archives_sampled``.
    """
    h = F.xxhash64(F.lit(seed), F.col("archive_path"))
    listed = (
        archives.select("archive_path")
        .distinct()
        .select("archive_path", platform_of().alias("platform"), h.alias("_h"))
        .withColumn("_bucket", F.shiftright("_h", 64 - SAMPLE_HASH_BUCKET_BITS))
    )
    per_bucket = listed.groupBy("platform", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    by_platform = Window.partitionBy("platform")
    running = Window.partitionBy("platform").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = per_bucket.select(
        "platform",
        "_bucket",
        "_n",
        F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_before"),
        F.sum("_n").over(by_platform).alias("archives_total"),
    ).withColumn("archives_sampled", F.greatest(F.lit(1), F.floor(F.col("archives_total") / 2)).cast("bigint"))
    buckets = buckets.withColumn("_left", F.col("archives_sampled") - F.col("_before")).where(F.col("_left") > 0)
    marked = listed.join(bounded_broadcast(buckets, MAX_BROADCAST_ARCHIVES), ["platform", "_bucket"], "inner")
    whole = marked.where(F.col("_n") <= F.col("_left"))
    straddling = marked.where(F.col("_n") > F.col("_left"))
    order = Window.partitionBy("platform", "_bucket").orderBy("_h", "archive_path")
    cut = straddling.withColumn("_pick", F.row_number().over(order)).where(F.col("_pick") <= F.col("_left"))
    cols = ["platform", "archive_path", F.col("archives_total").cast("bigint").alias("archives_total"), "archives_sampled"]
    return whole.select(*cols).unionByName(cut.select(*cols))


def content_date_audit_sampled(typed: DataFrame, chosen: DataFrame) -> DataFrame:
    """The content-date audit over the chosen archives only, with the sample sizes."""
    picked = bounded_broadcast(chosen.select("archive_path"), MAX_BROADCAST_ARCHIVES)
    rows = typed.join(picked, "archive_path", "left_semi")
    counts = _status_counts(audit_status(rows), ["platform"])
    sizes = chosen.select("platform", "archives_total", "archives_sampled").distinct()
    joined = sizes.join(counts, "platform", "left")
    return with_shares(joined, ["archives_total", "archives_sampled", "platform"])
