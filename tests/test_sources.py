"""Dump-tree readers and the audience mapping, on a small tree written by the test."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F


def _part(root: str, slug: str, day: str, n: int, rows: list[dict]) -> str:
    rel = f"{slug}___full/daily_dumps_chunked/sor-{slug}-{day}-full/part-{n:05d}.parquet"
    os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows), os.path.join(root, rel))
    return rel


@pytest.fixture(scope="module")
def tree():
    # Invented decisions for the test; the second Vidora file lacks content_type.
    root = tempfile.mkdtemp(prefix="sorlens-tree-")
    files = {
        _part(root, "vidora", "2025-03-01", 0, [{"uuid": "a", "platform_name": "Vidora", "content_type": "VIDEO"}]),
        _part(root, "vidora", "2025-03-01", 1, [{"uuid": "b", "platform_name": "Vidora"}, {"uuid": "b", "platform_name": "Vidora"}]),
        _part(root, "vidora", "2025-03-02", 0, [{"uuid": "c", "platform_name": "Vidora", "content_type": "TEXT"}]),
        _part(root, "vidora", "2025-04-01", 0, [{"uuid": "d", "platform_name": "Vidora", "content_type": "TEXT"}]),
        _part(root, "natter", "2025-03-01", 0, [{"uuid": "e", "platform_name": "Natter", "content_type": "IMAGE"}]),
    }
    with open(os.path.join(root, "README.txt"), "w") as f:
        f.write("not a part file\n")
    return root, files


def test_empty_table_has_the_schema(spark):
    from sorlens.sources.tables import empty_table

    df = empty_table(spark, "a string, n bigint, d date")
    assert df.schema.simpleString() == "struct<a:string,n:bigint,d:date>"
    assert df.count() == 0


def test_publishing_adds_versions_and_a_failed_check_keeps_the_old_one(spark):
    from sorlens.session import new_run_dir
    from sorlens.sources import sinks

    root = new_run_dir(spark, "versions")
    assert sinks.current_version(spark, root) is None
    write = lambda d, p: d.write.mode("errorifexists").parquet(p)
    first = sinks.publish_version(spark, spark.range(3), root, write)
    assert sinks.current_version(spark, root) == first

    def refuse(path):
        raise RuntimeError("refused")

    with pytest.raises(RuntimeError):
        sinks.publish_version(spark, spark.range(5), root, write, refuse)
    assert sinks.current_version(spark, root) == first
    second = sinks.publish_version(spark, spark.range(7), root, write)
    assert sinks.current_version(spark, root) == second
    assert spark.read.parquet(first).count() == 3 and spark.read.parquet(second).count() == 7


def test_a_second_publisher_from_the_same_version_fails(spark):
    from sorlens.session import new_run_dir
    from sorlens.sources import sinks

    root = new_run_dir(spark, "versions")

    def write(df, path):
        df.write.parquet(path)

    sinks.publish_version(spark, spark.range(3), root, write)
    started = sinks.latest_number(spark, root)
    first = sinks.publish_version(spark, spark.range(5), root, write, after=started)
    with pytest.raises(sinks.PublishedMeanwhile):
        sinks.publish_version(spark, spark.range(7), root, write, after=started)
    assert sinks.current_version(spark, root) == first
    sinks.write_text(spark, f"{root}/{sinks.PUBLISHED}/{3:020d}", "")  # as a publisher leaves it that stops while writing
    assert sinks.current_version(spark, root) == first
    assert sinks.current_version(spark, root) != sinks.publish_version(spark, spark.range(9), root, write)
    assert spark.read.parquet(sinks.current_version(spark, root)).count() == 9
    assert spark.read.parquet(first).count() == 5


def test_rewrite_never_writes_onto_its_input(spark, small_root):
    from sorlens.sources import sinks

    source = os.path.join(small_root, "taxonomy.parquet")
    with pytest.raises(ValueError):
        sinks.rewrite_table(spark, source, lambda d: d, table_root=source)
    path, table = sinks.rewrite_table(spark, source, lambda d: d.where("api_version = 'both'"))
    assert table.count() == spark.read.parquet(source).where("api_version = 'both'").count()
    assert path != source


def test_a_platform_with_nearly_all_rows_is_written_by_several_tasks(spark):
    from sorlens.session import new_run_dir
    from sorlens.sources import sinks

    name = F.when(F.col("id") % 100 == 0, "Natter").otherwise("Vidora")
    rows = spark.range(400_000).select(name.alias("platform_name"), F.sha2(F.col("id").cast("string"), 256).alias("uuid"))
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(setting, "2m")
    try:
        path = sinks.write_statements(rows, new_run_dir(spark, "hot"), partition_by=["platform_name"])
    finally:
        spark.conf.unset(setting)
    files = spark.read.parquet(path).where("platform_name = 'Vidora'").select(F.input_file_name()).distinct().count()
    assert files > 2


def test_the_newest_publication_wins_whatever_its_marker_time(spark):
    from sorlens.session import new_run_dir
    from sorlens.sources import sinks

    root = new_run_dir(spark, "markers")
    sinks.write_text(spark, f"{root}/{sinks.PUBLISHED}/{9 * 10**18:020d}-later", "old")
    sinks.publish(spark, root, "new")
    assert sinks.current_version(spark, root).endswith("/new")


def test_day_texts(spark):
    from sorlens.functions import parse_day_text

    valid = ["2025-03-01", "2025-03-01 00:00:00", "2024-02-29 23:59:59"]
    invalid = [None, "", "N/A", "2025-02-30", "2025-03-01\n", "2025-03-01 24:00:00", "2025-03-01 99:99:99", "31/12/2025", " 2025-03-01"]
    rows = spark.createDataFrame([(t,) for t in valid + invalid], "t string")
    assert [r.d is not None for r in rows.select(parse_day_text("t").alias("d")).collect()] == [True] * 3 + [False] * 9
