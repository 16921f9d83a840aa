"""Writers: result CSVs, partitioned statement tables and staged publishing.

A table is never rewritten in place. A new version is written to its own
folder, checked, and only then published by adding a small marker file that
names it; readers take the latest marker. Publishing only ever adds files:
nothing an earlier run wrote is overwritten or removed, the previous version
stays readable until the new one is complete, and a failed rewrite leaves it
untouched. Overwriting a path that is being read would empty it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sorlens.session import new_run_dir

# Folder of publication markers; the marker with the greatest name names the current version.
PUBLISHED = "_published"


def write_result_csv(df: DataFrame, path: str, single_file: bool = True) -> str:
    """Write a result as headed CSV under ``path``.

    ``single_file`` gathers the rows into one file; use it only for results
    whose size does not grow with the data (reports keyed by platform or
    month). Results that grow with the data, such as per-file manifests, are
    written as several headed part files, in order when ``df`` is sorted.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )
    return path


def read_result_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a result CSV written by :func:`write_result_csv` with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_statements(df: DataFrame, path: str, partition_by: Sequence[str] = ("platform_name", "api_version")) -> str:
    """Write a statement table as Parquet laid out by ``partition_by``.

    Rows are rebalanced by the same columns first, so each folder gets few files,
    while a platform that holds most rows is split over several tasks.
    ``maxRecordsPerFile`` bounds file sizes.
    """
    keys = list(partition_by)
    (
        df.hint("rebalance", *map(F.col, keys))
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", 5_000_000)
        .partitionBy(*keys)
        .parquet(path)
    )
    return path


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on Spark's file system."""
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a path pattern on Spark's file system."""
    fs, hpath = _hadoop_fs(spark, pattern)
    return sorted(str(status.getPath()) for status in fs.globStatus(hpath) or [])


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small text file through Spark's file system; an existing file is an error."""
    fs, hpath = _hadoop_fs(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file through Spark's file system (hidden names included)."""
    jvm = spark.sparkContext._jvm
    fs, hpath = _hadoop_fs(spark, path)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(hpath), "UTF-8"))
    try:
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
    finally:
        reader.close()
    return "\n".join(lines)


def _markers(spark: SparkSession, table_root: str) -> list[str]:
    """Names of a table's publication markers, the latest last."""
    folder = os.path.join(table_root, PUBLISHED)
    if not path_exists(spark, folder):
        return []
    fs, hpath = _hadoop_fs(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def latest_number(spark: SparkSession, table_root: str) -> int:
    """Number of a table's latest publication, 0 if there is none."""
    return max((int(name.split("-")[0]) for name in _markers(spark, table_root)), default=0)


def current_version(spark: SparkSession, table_root: str) -> str | None:
    """The published version folder of a versioned table, or None if none is published.

    A marker without content was left by a publisher that stopped while writing it, and counts for nothing.
    """
    for name in reversed(_markers(spark, table_root)):
        version = read_text(spark, os.path.join(table_root, PUBLISHED, name)).strip()
        if version:
            return os.path.join(table_root, version)
    return None


class PublishedMeanwhile(RuntimeError):
    """Another publisher was first, so this version does not build on the current one."""


def publish(spark: SparkSession, table_root: str, version: str, after: int | None = None) -> None:
    """Make ``version`` (a folder under ``table_root``) the current one by adding a marker.

    Markers are numbered. ``after`` is the number of the publication that the
    version builds on, by default the latest. The version claims the next number by
    creating its marker, which fails if another publisher has it already.
    """
    number = (latest_number(spark, table_root) if after is None else after) + 1
    marker = os.path.join(table_root, PUBLISHED, f"{number:020d}")
    try:
        write_text(spark, marker, version)
    except Exception as error:
        if path_exists(spark, marker):
            raise PublishedMeanwhile(f"{table_root} already has a publication {number}; start again from it") from error
        raise


def publish_version(
    spark: SparkSession,
    df: DataFrame,
    table_root: str,
    write: Callable[[DataFrame, str], object],
    check: Callable[[str], None] | None = None,
    after: int | None = None,
) -> str:
    """Write ``df`` as a new version of ``table_root`` and publish it when it checks out.

    ``write(df, path)`` writes the data; ``check(path)`` may raise to refuse
    publishing. The marker is added only after both succeed, so the previous
    version stays the current one on any failure. ``after`` is the publication
    that ``df`` was made from, by default the latest one as writing begins; if
    another version is published before this one, :class:`PublishedMeanwhile` is raised.
    """
    started = latest_number(spark, table_root) if after is None else after
    version = f"v-{uuid.uuid4().hex[:12]}"
    path = os.path.join(table_root, version)
    write(df, path)
    if check is not None:
        check(path)
    publish(spark, table_root, version, started)
    return path


def rewrite_table(
    spark: SparkSession,
    source: str,
    transform: Callable[[DataFrame], DataFrame],
    table_root: str | None = None,
    write: Callable[[DataFrame, str], object] | None = None,
) -> tuple[str, DataFrame]:
    """Replace a table by ``transform`` of it, through a new version folder.

    Returns the published path and the new table. The output never goes onto
    the path being read.
    """
    root = table_root or new_run_dir(spark, "rewrite")
    if os.path.abspath(root) == os.path.abspath(source):
        raise ValueError("output path must differ from the input path")
    src = spark.read.parquet(source)
    writer = write or (lambda d, p: d.write.mode("errorifexists").parquet(p))
    path = publish_version(spark, transform(src), root, writer)
    return path, spark.read.parquet(path)
