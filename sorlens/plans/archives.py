"""Jobs over the zipped CSV archives: ingestion, member accounting, content-date audit.

``archive_rows`` and ``archive_members`` hold what the archive reader
(:mod:`sorlens.sources.archives`) produces from an archive tree: the CSV data
lines with their position, and the member listing. Jobs named ``*_tree`` read
an archive tree directly.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sorlens.operators import archives as A
from sorlens.session import new_run_dir
from sorlens.sources import archives as archive_source
from sorlens.sources import sinks
from sorlens.sources.tables import ARCHIVE_MEMBERS, ARCHIVE_ROWS, read_table

# A valid date text in DuckDB SQL: 'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM:SS' naming a real day.
_DAY = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
    "THEN CAST(try_strptime(substr({c}, 1, 10), '%Y-%m-%d') AS DATE) END"
)

# Archive rows of CSV members with typed dates, in DuckDB SQL.
TYPED_ROWS_SQL = f"""
SELECT split_part(archive_path, '/', 1) AS platform, archive_path, member_name, record_no, uuid,
       {_DAY.format(c="content_date")} AS content_date,
       {_DAY.format(c="application_date")} AS application_date,
       content_date AS raw_content_date, application_date AS raw_application_date, territorial_scope
FROM archive_rows
WHERE ends_with(member_name, '.csv.zip') OR ends_with(member_name, '.csv')
"""

# In-scope typed rows with their audit status, in DuckDB SQL.
_STATUS_SQL = f"""
SELECT *, CASE WHEN content_date IS NULL THEN 'null'
               WHEN content_date = application_date THEN 'equal' ELSE 'different' END AS status
FROM ({TYPED_ROWS_SQL})
WHERE contains(territorial_scope, 'DE') AND application_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
"""

_SHARES = """
       total, "null", equal, different,
       CASE WHEN total = 0 THEN 0.0 ELSE "null" / total * 100 END AS null_pct,
       CASE WHEN total = 0 THEN 0.0 ELSE equal / total * 100 END AS equal_pct,
       CASE WHEN total = 0 THEN 0.0 ELSE different / total * 100 END AS diff_pct
"""

_COUNTS = """count(s.status) AS total, count_if(s.status = 'null') AS "null",
       count_if(s.status = 'equal') AS equal, count_if(s.status = 'different') AS different"""


def _typed(spark: SparkSession, root: str) -> DataFrame:
    return A.typed_rows(read_table(spark, root, ARCHIVE_ROWS))


def _members(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ARCHIVE_MEMBERS)


def ingest_archive_tree(spark: SparkSession, archive_root: str) -> DataFrame:
    """Read every archive under ``archive_root`` into the typed archive-row table."""
    return A.typed_rows(archive_source.read_archives(spark, archive_root))


def ingest_damaged_tree(spark: SparkSession, archive_root: str, out_root: str) -> DataFrame:
    """Write the typed rows of a tree to ``records`` and what could not be used to ``rejected``, both under ``out_root``.

    Returns the second table: one row for each rejected record, unreadable member or unreadable archive.
    """
    rows, rejected = archive_source.ingest_archives(spark, archive_root)
    A.typed_rows(rows).write.mode("errorifexists").parquet(os.path.join(out_root, "records"))
    rejected.write.mode("errorifexists").parquet(os.path.join(out_root, "rejected"))
    return spark.read.parquet(os.path.join(out_root, "rejected"))


def typed_archive_rows(spark: SparkSession, root: str) -> DataFrame:
    """The typed archive-row table from the stored archive rows."""
    return _typed(spark, root)


INGEST_ARCHIVES_SQL = TYPED_ROWS_SQL


def archive_member_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every archive member: read as CSV or skipped, and how many data lines it gave."""
    rows = read_table(spark, root, ARCHIVE_ROWS)
    return A.member_manifest(_members(spark, root), rows).orderBy("archive_path", "member_name")


ARCHIVE_MEMBER_MANIFEST_SQL = """
WITH c AS (SELECT archive_path, member_name, count(*) AS n FROM archive_rows GROUP BY ALL)
SELECT m.archive_path, m.member_name, m.member_bytes,
       CASE WHEN ends_with(m.member_name, '.csv.zip') OR ends_with(m.member_name, '.csv') THEN 'csv' ELSE 'skipped' END AS kind,
       CASE WHEN ends_with(m.member_name, '.csv.zip') OR ends_with(m.member_name, '.csv') THEN coalesce(c.n, 0) END AS data_rows
FROM archive_members m LEFT JOIN c ON m.archive_path = c.archive_path AND m.member_name = c.member_name
"""


def content_date_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per platform: content dates against decision dates for DE-scoped 2025 rows."""
    platforms = _members(spark, root).select(A.platform_of().alias("platform"))
    return A.content_date_audit(_typed(spark, root), platforms).orderBy("platform")


CONTENT_DATE_AUDIT_SQL = f"""
WITH p AS (SELECT DISTINCT split_part(archive_path, '/', 1) AS platform FROM archive_members),
c AS (SELECT p.platform, {_COUNTS} FROM p LEFT JOIN ({_STATUS_SQL}) s ON s.platform = p.platform GROUP BY p.platform)
SELECT platform, {_SHARES} FROM c
"""


def content_date_audit_by_archive(spark: SparkSession, root: str) -> DataFrame:
    """The content-date audit per archive: the partial counts behind the platform totals."""
    return A.content_date_audit_by_archive(_typed(spark, root), _members(spark, root)).orderBy("archive_path")


CONTENT_DATE_AUDIT_BY_ARCHIVE_SQL = f"""
WITH a AS (SELECT DISTINCT archive_path FROM archive_members),
c AS (SELECT a.archive_path, {_COUNTS} FROM a LEFT JOIN ({_STATUS_SQL}) s ON s.archive_path = a.archive_path
      GROUP BY a.archive_path)
SELECT archive_path, split_part(archive_path, '/', 1) AS platform, {_SHARES} FROM c
"""

CHOSEN_ARCHIVES_SCHEMA = "platform string, archive_path string, archives_total bigint, archives_sampled bigint"


def content_date_audit_sampled(spark: SparkSession, root: str) -> DataFrame:
    """The content-date audit over a repeatable half of each platform's archives.

    The chosen archives are written as a headed CSV beside the run, so the
    sample can be inspected and reused.
    """
    chosen = A.sample_archives(_members(spark, root)).orderBy("platform", "archive_path")
    path = sinks.write_result_csv(chosen, os.path.join(new_run_dir(spark, "archive_sample"), "chosen"), single_file=False)
    recorded = sinks.read_result_csv(spark, path, CHOSEN_ARCHIVES_SCHEMA)
    return A.content_date_audit_sampled(_typed(spark, root), recorded).orderBy("platform")


def chosen_archives(spark: SparkSession, root: str) -> DataFrame:
    """The archives the sampled audit reads, per platform."""
    return A.sample_archives(_members(spark, root)).orderBy("platform", "archive_path")


def _archives_in(spark: SparkSession, archive_root: str) -> DataFrame:
    """``archive_path`` and ``platform`` of the archives of a tree, without opening them."""
    listing = archive_source.list_archives(spark, archive_root)
    return listing.select(F.substring_index("path", "/", -2).alias("archive_path")).withColumn("platform", A.platform_of())


def content_date_audit_tree(spark: SparkSession, archive_root: str) -> DataFrame:
    """The content-date audit read straight from an archive tree."""
    typed = ingest_archive_tree(spark, archive_root)
    return A.content_date_audit(typed, _archives_in(spark, archive_root)).orderBy("platform")


def content_date_audit_sampled_tree(spark: SparkSession, archive_root: str) -> DataFrame:
    """The content-date audit over a repeatable half of a tree's archives; no other archive is opened."""
    chosen = A.sample_archives(_archives_in(spark, archive_root))
    typed = A.typed_rows(archive_source.read_archives(spark, archive_root, chosen=chosen))
    return A.content_date_audit_sampled(typed, chosen).orderBy("platform")
