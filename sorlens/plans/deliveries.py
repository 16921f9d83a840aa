"""A working table kept by dump day, in which days that are delivered again replace their rows.

Every delivery adds a folder of its own, laid out by platform and dump day; nothing
stored is changed. A version of the table is a list that names, for each platform
and day, the delivery that counts. It is published only when complete, and only if no
other version was published since it was begun.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sorlens import defaults
from sorlens.operators import prepare
from sorlens.operators.lookup import bounded_broadcast
from sorlens.plans.analysis import PLATFORM_SQL
from sorlens.schema import WORKING_TABLE_SCHEMA, conform
from sorlens.sources import sinks
from sorlens.sources.tables import empty_table

DATA = "data"
DAY = ["platform_slug", "dump_day"]
DAYS_SCHEMA = "platform_slug string, dump_day date, delivery string, rows bigint"
PLACE = {"platform_slug": T.StringType(), "dump_day": T.DateType(), "delivery": T.StringType()}
STORED_SCHEMA = T.StructType([*WORKING_TABLE_SCHEMA.fields, *(T.StructField(name, kind) for name, kind in PLACE.items())])


def current_days(spark: SparkSession, table_root: str) -> DataFrame:
    """The published list of days: platform_slug, dump_day, the delivery that counts, and its rows."""
    version = sinks.current_version(spark, table_root)
    return spark.read.schema(DAYS_SCHEMA).parquet(version) if version else empty_table(spark, DAYS_SCHEMA)


def read_delivered_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The working table as last published."""
    days = current_days(spark, table_root).where("rows > 0").select(*DAY, "delivery")
    stored = spark.read.schema(STORED_SCHEMA).parquet(os.path.join(table_root, DATA))
    return conform(stored.join(bounded_broadcast(days), [*DAY, "delivery"], "left_semi"), WORKING_TABLE_SCHEMA)


def deliver_days(spark: SparkSession, table_root: str, files: DataFrame, rows: DataFrame) -> DataFrame:
    """Prepare ``rows`` and let them replace the days of the listed files.

    ``files`` (file_path, platform_slug, dump_day) lists all files of the delivered
    days; ``rows`` are raw dump rows, of which those of other files are left out.
    Returns, for each delivered platform and day, the rows that the working table
    held before and holds now. Raises :class:`sorlens.sources.sinks.PublishedMeanwhile`
    if another delivery was published since this one began.
    """
    started, before = sinks.latest_number(spark, table_root), current_days(spark, table_root)
    delivery = uuid.uuid4().hex[:12]
    prepared = prepare.prepare_working_table(rows, columns=[*defaults.WORKING_COLUMNS, "dump_file"])
    placed = prepared.join(bounded_broadcast(files.select(F.col("file_path").alias("dump_file"), *DAY)), "dump_file").drop("dump_file")
    folder = os.path.join(table_root, DATA, f"delivery={delivery}")
    placed.hint("rebalance", *map(F.col, DAY)).write.mode("errorifexists").partitionBy(*DAY).parquet(folder)
    written = spark.read.schema(STORED_SCHEMA).parquet(folder).groupBy(*DAY).agg(F.count(F.lit(1)).alias("rows"))
    days = files.select(*DAY).distinct()
    new = days.join(written, DAY, "left").select(*DAY, F.lit(delivery).alias("delivery"), F.coalesce("rows", F.lit(0)).alias("rows"))
    listed = before.join(days, DAY, "left_anti").unionByName(new)
    version = sinks.publish_version(spark, listed, table_root, lambda df, path: df.write.parquet(path), after=started)
    now = spark.read.schema(DAYS_SCHEMA).parquet(version).where(F.col("delivery") == delivery)
    earlier = before.select(*DAY, F.col("rows").alias("earlier"))
    return now.join(earlier, DAY, "left").select(*DAY, F.coalesce("earlier", F.lit(0)).alias("rows_before"), F.col("rows").alias("rows_after"))


# The table after all days are delivered in full, in DuckDB SQL.
DELIVERED_TABLE_SQL = f"""
SELECT uuid, category, content_type, automated_detection, automated_decision, territorial_scope, application_date,
       {PLATFORM_SQL} AS platform_name, decision_visibility,
       CASE WHEN CAST(application_date AS DATE) < DATE '2025-07-01' THEN 'v1' ELSE 'v2' END AS api_version
FROM dump_rows SEMI JOIN dump_files ON dump_file = file_path
WHERE contains(territorial_scope, 'DE') AND CAST(application_date AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
"""
