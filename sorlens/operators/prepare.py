"""From raw dump rows to the working table, and from there to the analysis cohort.

All steps here are narrow transformations (select, filter, derived columns):
they run in the scan's stage without any shuffle, and their filters are pushed
into the Parquet reader.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sorlens import defaults
from sorlens.functions import canonical_platform, in_window, scope_covers, version_tag


def select_required(df: DataFrame, columns: Sequence[str] = defaults.WORKING_COLUMNS) -> DataFrame:
    """Keep ``columns`` in their given order; fail naming every missing one."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError("missing columns: " + ",".join(missing))
    return df.select(*columns)


def normalize_platform(df: DataFrame, column: str = "platform_name") -> DataFrame:
    """Replace the platform name by its canonical spelling (alias suffix removed)."""
    return df.withColumn(column, canonical_platform(column))


def filter_territory(df: DataFrame, code: str = defaults.TERRITORY, column: str = "territorial_scope") -> DataFrame:
    """Keep rows whose scope text contains ``code``; multi-country rows stay, nulls go."""
    return df.where(scope_covers(column, code))


def filter_date_range(
    df: DataFrame,
    start: dt.date = defaults.WINDOW_START,
    end: dt.date = defaults.WINDOW_END,
    column: str = "application_date",
) -> DataFrame:
    """Keep rows whose date lies in ``start..end`` inclusive; null dates go."""
    return df.where(in_window(column, start, end))


def tag_api_version(
    df: DataFrame, cutoff: dt.date = defaults.VERSION_CUTOFF, column: str = "application_date"
) -> DataFrame:
    """Add ``api_version``: ``v1`` before ``cutoff``, else ``v2`` (null dates too)."""
    return df.withColumn("api_version", version_tag(column, cutoff))


def filter_api_version(df: DataFrame, version: str = "v1") -> DataFrame:
    """Keep one schema version.

    The ``api_version`` column must exist: passing every row of an untagged
    input would silently mix versions.
    """
    if "api_version" not in df.columns:
        raise ValueError("input has no api_version column; tag it before filtering by version")
    return df.where(F.col("api_version") == F.lit(version))


def exclude_categories(
    df: DataFrame,
    labels: Sequence[str] = defaults.BOUNDARY_BLEED_LABELS,
    match: str = "exact",
    column: str = "category",
    prefix: str = defaults.LABEL_PREFIX,
) -> DataFrame:
    """Drop rows whose category is null or one of ``labels``.

    ``match="exact"`` compares the stored text as it is, so prefixed labels
    stay. ``match="unprefixed"`` first removes one leading ``prefix`` and then
    compares, which removes the labels whether or not they carry the prefix.
    """
    c = F.col(column)
    if match == "exact":
        key = c
    elif match == "unprefixed":
        key = F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)
    else:
        raise ValueError(f"match must be 'exact' or 'unprefixed', not {match!r}")
    return df.where(c.isNotNull() & ~key.isin(list(labels)))


def tag_platform(df: DataFrame, name: str, column: str = "platform_name") -> DataFrame:
    """Set a constant source label, replacing any stored value."""
    return df.withColumn(column, F.lit(name))


def union_platforms(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL of same-schema inputs by column name; duplicates stay."""
    if not frames:
        raise ValueError("no inputs to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def split_by_territory(
    raw: DataFrame,
    code: str = defaults.TERRITORY,
    cutoff: dt.date = defaults.VERSION_CUTOFF,
    columns: Sequence[str] = defaults.WORKING_COLUMNS,
) -> DataFrame:
    """Rows whose scope covers ``code``, narrowed and tagged with their version.

    No date filter yet; the platform name takes its canonical spelling.
    """
    rows = filter_territory(select_required(raw, columns), code)
    return tag_api_version(normalize_platform(rows), cutoff)


def prepare_working_table(
    raw: DataFrame,
    code: str = defaults.TERRITORY,
    start: dt.date = defaults.WINDOW_START,
    end: dt.date = defaults.WINDOW_END,
    cutoff: dt.date = defaults.VERSION_CUTOFF,
    columns: Sequence[str] = defaults.WORKING_COLUMNS,
) -> DataFrame:
    """Raw dump rows to the ten-column working table.

    Nine working columns, scope covering ``code``, dates in ``start..end``,
    ``api_version`` by ``cutoff`` and one spelling per platform. Labels,
    visibility and scope texts are left as stored. Nothing is deduplicated.
    """
    return filter_date_range(split_by_territory(raw, code, cutoff, columns), start, end)


def analysis_cohort(
    decisions: DataFrame,
    version: str = "v1",
    labels: Sequence[str] = defaults.BOUNDARY_BLEED_LABELS,
    match: str = "exact",
) -> DataFrame:
    """The shared analysis cohort of the working table.

    One schema version, one spelling per platform, null and boundary-bleed
    categories removed. All working-table columns are kept.
    """
    rows = filter_api_version(decisions, version)
    return exclude_categories(normalize_platform(rows), labels, match)


def version_rows(decisions: DataFrame, version: str = "v1") -> DataFrame:
    """One schema version of the working table with canonical platform names."""
    return normalize_platform(filter_api_version(decisions, version))
