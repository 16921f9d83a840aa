"""Narrowing raw dump files to the working columns, with one manifest row per file.

The dump tree is described by a file listing (``file_path``, ``platform_slug``,
``dump_day``, ``size_bytes``, ``column_names``) and its rows carry the file they
came from (``dump_file``). A file's fate depends only on its own column list, so
the manifest is computed from the listing plus one aggregation of row counts per
file; no per-file loop runs on the driver, and a failing file never stops the
run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sorlens import defaults
from sorlens.operators.lookup import bounded_broadcast

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("cols_in", T.LongType()),
        T.StructField("cols_out", T.LongType()),
        T.StructField("dropped_cols", T.LongType()),
    ]
)

# Files marked for a broadcast semi-join when at most this many are selected.
MAX_BROADCAST_FILES = 200_000


def rows_per_file(rows: DataFrame) -> DataFrame:
    """Row count per source file (``dump_file``), repeated rows counted."""
    return rows.groupBy("dump_file").agg(F.count(F.lit(1)).alias("file_rows"))


def file_status(files: DataFrame, columns: Sequence[str] = defaults.WORKING_COLUMNS) -> DataFrame:
    """Add ``status`` (without counts) and ``cols_in`` to each listed file.

    ``error_missing_columns:<names>`` names the missing working columns in
    their fixed order; ``skipped_already_reduced`` marks a file holding exactly
    the working columns in order; anything else is ``processed``.
    """
    wanted = F.array(*[F.lit(c) for c in columns])
    missing = F.filter(wanted, lambda c: ~F.array_contains(F.col("column_names"), c))
    status = (
        F.when(F.size(missing) > 0, F.concat(F.lit("error_missing_columns:"), F.array_join(missing, ",")))
        .when(F.col("column_names") == wanted, F.lit("skipped_already_reduced"))
        .otherwise(F.lit("processed"))
    )
    return files.withColumn("status", status).withColumn("cols_in", F.size("column_names").cast("bigint"))


def manifest(files_with_status: DataFrame, counts: DataFrame, n_columns: int = len(defaults.WORKING_COLUMNS)) -> DataFrame:
    """Manifest rows for files with a status, given row counts per file."""
    joined = files_with_status.join(counts, files_with_status["file_path"] == counts["dump_file"], "left")
    ok = ~F.col("status").startswith("error_")
    rows = F.when(ok, F.coalesce(F.col("file_rows"), F.lit(0)).cast("bigint"))
    cols_out = F.when(ok, F.lit(n_columns).cast("bigint"))
    dropped = F.when(ok, F.col("cols_in") - F.lit(n_columns))
    return joined.select(
        F.col("file_path").alias("source_file"),
        "status",
        rows.alias("rows"),
        "cols_in",
        cols_out.alias("cols_out"),
        dropped.cast("bigint").alias("dropped_cols"),
    )


def dry_run_manifest(files: DataFrame) -> DataFrame:
    """One ``dry_run`` row per listed file with null counts; nothing is read."""
    null = F.lit(None).cast("bigint")
    return files.select(
        F.col("file_path").alias("source_file"),
        F.lit("dry_run").alias("status"),
        null.alias("rows"),
        null.alias("cols_in"),
        null.alias("cols_out"),
        null.alias("dropped_cols"),
    )


def skipped_exists_manifest(files: DataFrame) -> DataFrame:
    """One ``skipped_exists`` row per file whose output an earlier run wrote."""
    null = F.lit(None).cast("bigint")
    return files.select(
        F.col("file_path").alias("source_file"),
        F.lit("skipped_exists").alias("status"),
        null.alias("rows"),
        null.alias("cols_in"),
        null.alias("cols_out"),
        null.alias("dropped_cols"),
    )


def narrowed_rows(
    rows: DataFrame, files_with_status: DataFrame, columns: Sequence[str] = defaults.WORKING_COLUMNS
) -> DataFrame:
    """The working columns of the rows of ``processed`` files, with their layout keys.

    The processed file list is joined as a broadcast only when its size is
    proven small; otherwise the planner picks the join. Platform slug and dump
    day come with the file listing, so the output can be laid out by them.
    """
    processed = files_with_status.where(F.col("status") == F.lit("processed")).select(
        F.col("file_path").alias("dump_file"), "platform_slug", "dump_day"
    )
    processed = bounded_broadcast(processed, MAX_BROADCAST_FILES)
    return rows.select(*columns, "dump_file").join(processed, "dump_file", "inner").select(
        *columns, "platform_slug", "dump_day"
    )


def day_folder(path_col: str = "file_path") -> F.Column:
    """The folder holding a file: the path segment before the file name."""
    parts = F.split(F.col(path_col), "/")
    return F.element_at(parts, -2)


def file_name(path_col: str = "file_path") -> F.Column:
    """The last path segment."""
    return F.element_at(F.split(F.col(path_col), "/"), -1)


def subset_files(files: DataFrame, day_prefix: str | None, max_parts: int | None) -> DataFrame:
    """Files in day folders starting with ``day_prefix`` named ``part-*.parquet``.

    Sorted by path, the first ``max_parts`` are kept; ``0`` or ``None`` means
    no cap.
    """
    named = file_name().startswith("part-") & file_name().endswith(".parquet")
    chosen = files.where(named)
    if day_prefix:
        chosen = chosen.where(day_folder().startswith(day_prefix))
    if max_parts:
        chosen = chosen.orderBy("file_path").limit(int(max_parts))
    return chosen


def files_before(files: DataFrame, day: dt.date) -> DataFrame:
    """Listed files whose dump day is before ``day``."""
    return files.where(F.col("dump_day") < F.lit(day))


def overview(files: DataFrame) -> DataFrame:
    """Per platform of a file listing with ``file_rows``: files, bytes, rows, widest and narrowest column lists, days."""
    width = F.size("column_names")
    return files.groupBy("platform_slug").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").cast("bigint").alias("total_bytes"),
        F.coalesce(F.sum("file_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.max(width).cast("bigint").alias("max_columns"),
        F.min(width).cast("bigint").alias("min_columns"),
        F.count_distinct("dump_day").alias("days"),
    )


def folder_audit(folders: DataFrame, files: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per platform and month from ``start`` to ``end``: calendar days, day folders, and how many of them hold files.

    ``folders`` lists the day folders (platform_slug, dump_day) and ``files`` the
    files with the same columns. Every platform with a folder has a row for every month.
    """
    day = ["platform_slug", "dump_day"]
    per_day = folders.select(*day).distinct().join(files.groupBy(*day).agg(F.count(F.lit(1)).alias("files")), day, "left")
    every = F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
    calendar = folders.select("platform_slug").distinct().withColumn("dump_day", F.explode(every))
    joined = calendar.join(per_day.withColumn("folder", F.lit(True)), day, "left")
    days = joined.groupBy("platform_slug", F.trunc("dump_day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("calendar_days"), F.count("folder").alias("day_folders"),
        F.count("files").alias("non_empty_days"), F.coalesce(F.sum("files"), F.lit(0)).alias("files"),
    )
    empty, missing = F.col("day_folders") - F.col("non_empty_days"), F.col("calendar_days") - F.col("day_folders")
    return days.select(
        "platform_slug", "month", "calendar_days", "day_folders", "non_empty_days", empty.alias("empty_days"), missing.alias("missing_days"), "files",
    )
