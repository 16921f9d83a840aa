"""Jobs over the raw dump tree: narrowing runs with manifests, coverage and overview.

A narrowing run writes the working columns of each processed file laid out by
platform and dump day, under a folder of its own (``data/run=<id>``), then
commits by adding its handled files to a ledger, then writes its manifest as a
headed CSV. Readers and reruns trust only committed runs: a run that died
before committing is ignored and its files are handled again, so no row is
written twice. Source files are only read, never moved or deleted.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sorlens import defaults
from sorlens.operators import daysketch
from sorlens.operators import narrowing as N
from sorlens.operators.lookup import bounded_broadcast
from sorlens.session import materialize, new_run_dir
from sorlens.sources import dumps as dump_source
from sorlens.sources import sinks
from sorlens.sources.tables import DUMP_FILES, RAW_ROWS, empty_table, read_table

LEDGER = "_ledger"
DATA = "data"
MANIFESTS = "manifests"


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DUMP_FILES)


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RAW_ROWS)


# Narrowed rows: the working columns, and the platform and day folders that they lie in.
NARROWED_SCHEMA = ", ".join(f"{c} {'timestamp_ntz' if c == 'application_date' else 'string'}" for c in defaults.WORKING_COLUMNS) + ", platform_slug string, dump_day date"


def committed_files(spark: SparkSession, out_root: str) -> DataFrame:
    """Source files that committed runs under ``out_root`` already handled."""
    ledger = os.path.join(out_root, LEDGER)
    if not sinks.path_exists(spark, ledger):
        return empty_table(spark, "source_file string, run_id string")
    return spark.read.parquet(ledger).select("source_file", "run_id")


def record_done(spark: SparkSession, out_root: str, done: DataFrame, run_id: str) -> None:
    """Commit a run: append its handled source files to the ledger."""
    ledger = os.path.join(out_root, LEDGER, f"run_id={run_id}")
    done.select("source_file").write.mode("errorifexists").parquet(ledger)


def read_narrowed(spark: SparkSession, out_root: str) -> DataFrame:
    """The narrowed rows of all committed runs under ``out_root``."""
    runs = [r["run_id"] for r in committed_files(spark, out_root).select("run_id").distinct().collect()]
    paths = [p for p in (os.path.join(out_root, DATA, f"run={r}") for r in runs) if sinks.path_exists(spark, p)]
    if not paths:
        return empty_table(spark, NARROWED_SCHEMA)
    return spark.read.schema(NARROWED_SCHEMA).option("basePath", os.path.join(out_root, DATA)).parquet(*paths).drop("run")


def narrow_files(
    spark: SparkSession, files: DataFrame, rows: DataFrame, out_root: str, subset: bool = False, counts: DataFrame | None = None
) -> DataFrame:
    """Narrow the listed files and return their manifest (as written to CSV).

    ``subset`` restricts the row scan to the listed files first, for capped
    trial runs over a few files of a large tree. ``counts`` gives the rows of
    each file (dump_file, file_rows) if they are known; otherwise they are counted.
    """
    run_id = uuid.uuid4().hex[:12]
    with_status = N.file_status(files)
    if subset:
        wanted = bounded_broadcast(files.select(F.col("file_path").alias("dump_file")), N.MAX_BROADCAST_FILES)
        rows = rows.join(wanted, "dump_file", "left_semi")
    with_status = with_status.persist()
    data = N.narrowed_rows(rows, with_status)
    data = data.hint("rebalance", F.col("platform_slug"), F.col("dump_day"))
    data.write.mode("errorifexists").partitionBy("platform_slug", "dump_day").parquet(
        os.path.join(out_root, DATA, f"run={run_id}")
    )
    manifest = N.manifest(with_status, N.rows_per_file(rows) if counts is None else counts)
    manifest_path = os.path.join(out_root, MANIFESTS, f"run-{run_id}")
    sinks.write_result_csv(manifest.orderBy("source_file"), manifest_path, single_file=False)
    written = sinks.read_result_csv(spark, manifest_path, N.MANIFEST_SCHEMA)
    done = written.where(~F.col("status").startswith("error_"))
    record_done(spark, out_root, done, run_id)
    with_status.unpersist()
    return written


def resume_narrowing(spark: SparkSession, files: DataFrame, rows: DataFrame, out_root: str) -> DataFrame:
    """Handle only files without committed output; the others are ``skipped_exists``.

    Returns one manifest row per listed file. When only files with missing
    columns are left, they stay errors, and neither is a row read nor a file written.
    """
    done = committed_files(spark, out_root).select(F.col("source_file").alias("file_path")).distinct()
    pending = files.join(done, "file_path", "left_anti")
    skipped = N.skipped_exists_manifest(files.join(done, "file_path", "left_semi"))
    failing = N.file_status(pending).where(F.col("status").startswith("error_"))
    if failing.count() == pending.count():
        none = empty_table(spark, "dump_file string, file_rows bigint")
        return skipped.unionByName(N.manifest(failing, none))
    handled = narrow_files(spark, pending, rows, out_root, subset=True)
    return skipped.unionByName(handled)


def narrow_daily_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Narrow every dump file to the working columns; return the manifest."""
    return narrow_files(spark, _files(spark, root), _rows(spark, root), new_run_dir(spark, "narrowed"))


NARROW_DAILY_DUMPS_SQL = """
WITH s AS (
  SELECT file_path, len(column_names) AS cols_in,
         list_filter(['uuid', 'category', 'content_type', 'automated_detection', 'automated_decision',
                      'territorial_scope', 'application_date', 'platform_name', 'decision_visibility'],
                     lambda c: NOT list_contains(column_names, c)) AS missing,
         column_names = ['uuid', 'category', 'content_type', 'automated_detection', 'automated_decision',
                         'territorial_scope', 'application_date', 'platform_name', 'decision_visibility'] AS reduced
  FROM dump_files
), c AS (SELECT dump_file, count(*) AS n FROM dump_rows GROUP BY dump_file)
SELECT file_path AS source_file,
       CASE WHEN len(missing) > 0 THEN 'error_missing_columns:' || array_to_string(missing, ',')
            WHEN reduced THEN 'skipped_already_reduced' ELSE 'processed' END AS status,
       CASE WHEN len(missing) = 0 THEN coalesce(c.n, 0) END AS rows,
       cols_in,
       CASE WHEN len(missing) = 0 THEN 9 END AS cols_out,
       CASE WHEN len(missing) = 0 THEN cols_in - 9 END AS dropped_cols
FROM s LEFT JOIN c ON s.file_path = c.dump_file
"""


def narrow_dump_tree(spark: SparkSession, tree: str, out_root: str) -> DataFrame:
    """Narrow the files of a dump tree on disk into ``out_root``; return the manifest.

    Row counts come from the files' footers. The source files are only read.
    """
    files = materialize(dump_source.file_facts(spark, tree), "tree-files")
    counts = files.select(F.col("file_path").alias("dump_file"), "file_rows")
    return narrow_files(spark, files.drop("file_rows"), dump_source.scan_daily_dumps(spark, tree), out_root, counts=counts)


def narrow_dumps_dry_run(spark: SparkSession, root: str) -> DataFrame:
    """List every file a narrowing run would handle; write only the manifest."""
    manifest = N.dry_run_manifest(_files(spark, root)).orderBy("source_file")
    path = sinks.write_result_csv(manifest, os.path.join(new_run_dir(spark, "narrow_plan"), MANIFESTS), single_file=False)
    return sinks.read_result_csv(spark, path, N.MANIFEST_SCHEMA)


NARROW_DUMPS_DRY_RUN_SQL = """
SELECT file_path AS source_file, 'dry_run' AS status, CAST(NULL AS BIGINT) AS rows,
       CAST(NULL AS BIGINT) AS cols_in, CAST(NULL AS BIGINT) AS cols_out, CAST(NULL AS BIGINT) AS dropped_cols
FROM dump_files
"""

# Parameters of the capped trial run: day folders with this prefix, this many files.
SUBSET_DAY_PREFIX = "sor-vidora-2025-03"
SUBSET_MAX_PARTS = 50


def narrow_dump_subset(
    spark: SparkSession, root: str, day_prefix: str | None = SUBSET_DAY_PREFIX, max_parts: int | None = SUBSET_MAX_PARTS
) -> DataFrame:
    """Capped trial run: only day folders with a prefix, then the first files by path."""
    files = N.subset_files(_files(spark, root), day_prefix, max_parts)
    rows = _rows(spark, root)
    if max_parts:  # at most that many paths, so that the scan itself skips all other files
        rows = rows.where(F.col("dump_file").isin([r["file_path"] for r in files.select("file_path").collect()]))
    return narrow_files(spark, files, rows, new_run_dir(spark, "narrowed_subset"), subset=True)


NARROW_DUMP_SUBSET_SQL = f"""
WITH k AS (
  SELECT file_path FROM dump_files
  WHERE starts_with(string_split(file_path, '/')[-2], 'sor-vidora-2025-03')
    AND starts_with(string_split(file_path, '/')[-1], 'part-')
    AND ends_with(string_split(file_path, '/')[-1], '.parquet')
  ORDER BY file_path LIMIT 50
)
SELECT * FROM ({NARROW_DAILY_DUMPS_SQL}) WHERE source_file IN (SELECT file_path FROM k)
"""


def resume_dump_narrowing(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Resume narrowing into ``out_root``, handling only files without committed output."""
    return resume_narrowing(spark, _files(spark, root), _rows(spark, root), out_root)


def dump_coverage(
    spark: SparkSession, root: str, start: dt.date = defaults.WINDOW_START, end: dt.date = defaults.WINDOW_END
) -> DataFrame:
    """Per month of the window: calendar days, days with files, days with rows, files.

    Calendar days stand in for day folders, as a file listing cannot show
    empty folders.
    """
    files = _files(spark, root)
    counts = N.rows_per_file(_rows(spark, root))
    per_file = files.join(counts, files["file_path"] == counts["dump_file"], "left")
    per_day = per_file.groupBy("dump_day").agg(
        F.count(F.lit(1)).alias("_files"),
        F.bool_or(F.coalesce(F.col("file_rows"), F.lit(0)) > 0).alias("_has_rows"),
    )
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    joined = calendar.join(per_day, calendar["day"] == per_day["dump_day"], "left")
    return (
        joined.groupBy(F.trunc("day", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.count_if(F.col("_files").isNotNull()).alias("days_with_files"),
            F.count_if(F.coalesce(F.col("_has_rows"), F.lit(False))).alias("days_with_rows"),
            F.coalesce(F.sum("_files"), F.lit(0)).cast("bigint").alias("files"),
        )
        .orderBy("month")
    )


DUMP_COVERAGE_SQL = """
WITH c AS (SELECT dump_file, count(*) AS n FROM dump_rows GROUP BY dump_file),
d AS (SELECT dump_day, count(*) AS files, bool_or(coalesce(c.n, 0) > 0) AS has_rows
      FROM dump_files f LEFT JOIN c ON f.file_path = c.dump_file GROUP BY dump_day),
cal AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS days,
       count(d.dump_day) AS days_with_files, count_if(coalesce(has_rows, false)) AS days_with_rows,
       CAST(coalesce(sum(files), 0) AS BIGINT) AS files
FROM cal LEFT JOIN d ON cal.day = d.dump_day GROUP BY 1
"""


def raw_dataset_overview(spark: SparkSession, root: str) -> DataFrame:
    """Per platform: files, bytes, rows, widest and narrowest column lists, days."""
    files = _files(spark, root)
    counts = N.rows_per_file(_rows(spark, root))
    return N.overview(files.join(counts, files["file_path"] == counts["dump_file"], "left")).orderBy("platform_slug")


def dump_tree_overview(spark: SparkSession, tree: str) -> DataFrame:
    """The overview of a dump tree on disk, from its listing and the files' footers alone."""
    return N.overview(dump_source.file_facts(spark, tree)).orderBy("platform_slug")


RAW_DATASET_OVERVIEW_SQL = """
WITH c AS (SELECT dump_file, count(*) AS n FROM dump_rows GROUP BY dump_file)
SELECT platform_slug, count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       CAST(coalesce(sum(c.n), 0) AS BIGINT) AS rows,
       max(len(column_names)) AS max_columns, min(len(column_names)) AS min_columns,
       count(DISTINCT dump_day) AS days
FROM dump_files f LEFT JOIN c ON f.file_path = c.dump_file GROUP BY platform_slug
"""


SUMMARIES_SCHEMA = "platform_slug string, dump_day date, day_rows bigint, ids binary"


def stored_summaries(spark: SparkSession, store: str) -> DataFrame:
    """The day summaries under ``store``; none if it does not exist yet."""
    return spark.read.schema(SUMMARIES_SCHEMA).parquet(store) if sinks.path_exists(spark, store) else empty_table(spark, SUMMARIES_SCHEMA)


def add_day_summaries(spark: SparkSession, store: str, files: DataFrame, rows: DataFrame) -> None:
    """Add the summaries of the listed files' days to ``store``; days that it holds already are left out.

    Only ``rows`` are read, so pass the rows of the new days alone.
    """
    new = files.join(stored_summaries(spark, store).select(*daysketch.KEYS), list(daysketch.KEYS), "left_anti")
    daysketch.summarize_days(materialize(new, "new-day-files"), rows).write.mode("append").parquet(store)


def distinct_ids_by_dump_day(spark: SparkSession, root: str) -> DataFrame:
    """Summarize every dump day and report each platform's rows and distinct ids by day and so far."""
    store = new_run_dir(spark, "day_summaries")
    add_day_summaries(spark, store, _files(spark, root), _rows(spark, root))
    return daysketch.distinct_so_far(stored_summaries(spark, store)).orderBy("platform_slug", "dump_day")


# Exact rows and distinct ids, which the estimates come close to.
DISTINCT_IDS_BY_DUMP_DAY_SQL = """
WITH d AS (SELECT DISTINCT platform_slug, dump_day FROM dump_files),
r AS (SELECT platform_slug, dump_day, uuid FROM dump_files JOIN dump_rows ON dump_file = file_path),
firsts AS (SELECT platform_slug, uuid, min(dump_day) AS dump_day FROM r GROUP BY ALL),
n AS (SELECT platform_slug, dump_day, count(*) AS day_rows, count(DISTINCT uuid) AS day_ids FROM r GROUP BY ALL),
f AS (SELECT platform_slug, dump_day, count(uuid) AS new_ids FROM firsts GROUP BY ALL)
SELECT platform_slug, dump_day, coalesce(day_rows, 0) AS day_rows, coalesce(day_ids, 0) AS day_ids,
       CAST(coalesce(sum(day_rows) OVER w, 0) AS BIGINT) AS total_rows, CAST(coalesce(sum(new_ids) OVER w, 0) AS BIGINT) AS total_ids
FROM d LEFT JOIN n USING (platform_slug, dump_day) LEFT JOIN f USING (platform_slug, dump_day)
WINDOW w AS (PARTITION BY platform_slug ORDER BY dump_day)
"""


def dump_folder_audit(
    spark: SparkSession, tree: str, start: dt.date = defaults.WINDOW_START, end: dt.date = defaults.WINDOW_END
) -> DataFrame:
    """Day folders of a dump tree per platform and month: with files, empty, and missing altogether."""
    files = dump_source.list_tree_files(spark, tree)
    return N.folder_audit(dump_source.list_day_folders(spark, tree), files, start, end).orderBy("platform_slug", "month")


def schema_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Per platform, raw columns that some of its files lack, with file counts."""
    raw_columns = [c for c in _rows(spark, root).columns if c != "dump_file"]
    files = _files(spark, root)
    per_file = files.select(
        "platform_slug",
        F.explode(F.array(*[F.lit(c) for c in raw_columns])).alias("column"),
        "column_names",
    )
    agg = per_file.groupBy("platform_slug", "column").agg(
        F.count(F.lit(1)).alias("files_total"),
        F.count_if(~F.array_contains(F.col("column_names"), F.col("column"))).alias("files_missing"),
    )
    return agg.where(F.col("files_missing") > 0).orderBy("platform_slug", "column")


SCHEMA_CONSISTENCY_SQL = """
WITH cols AS (
  SELECT unnest(['uuid', 'decision_visibility', 'decision_visibility_other', 'end_date_visibility_restriction',
    'decision_monetary', 'decision_monetary_other', 'end_date_monetary_restriction', 'decision_provision',
    'end_date_service_restriction', 'decision_account', 'end_date_account_restriction', 'account_type',
    'decision_ground', 'decision_ground_reference_url', 'illegal_content_legal_ground',
    'illegal_content_explanation', 'incompatible_content_ground', 'incompatible_content_explanation',
    'incompatible_content_illegal', 'category', 'category_addition', 'category_specification',
    'category_specification_other', 'content_type', 'content_type_other', 'content_language', 'content_date',
    'territorial_scope', 'application_date', 'decision_facts', 'source_type', 'source_identity',
    'automated_detection', 'automated_decision', 'platform_name', 'platform_uid', 'created_at']) AS "column"
)
SELECT platform_slug, "column", count(*) AS files_total,
       count_if(NOT list_contains(column_names, "column")) AS files_missing
FROM dump_files CROSS JOIN cols GROUP BY ALL HAVING count_if(NOT list_contains(column_names, "column")) > 0
"""
