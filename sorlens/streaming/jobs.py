"""Structured Streaming jobs: keep the working table and two reports current.

All three read a folder of Parquet files as a stream with a declared schema and
keep their progress in a checkpoint folder, so a stopped job restarted on the
same checkpoint continues where it stopped, with no input row lost or counted
twice.

* :func:`start_prepare_stream` appends prepared rows to the working table
  through the file sink, whose commit log makes the output exactly-once.
  There is no watermark: rows dated long before their arrival are kept.
* :func:`start_monthly_counts_stream` and :func:`start_date_audit_stream` keep
  a running aggregation in the checkpointed state store. The state is bounded
  by the number of groups (platform by month, or platform), never by rows, and
  late rows update their month. After each micro-batch the whole (small)
  result is written as a new version folder (named by the batch id and a
  unique suffix) and published by a marker; a replayed batch writes and
  publishes a fresh version, and nothing earlier is overwritten.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sorlens.functions import canonical_platform, month_start
from sorlens.operators import archives as A
from sorlens.operators import prepare
from sorlens.schema import ARCHIVE_ROWS_SCHEMA, RAW_ROWS_SCHEMA, WORKING_TABLE_SCHEMA, conform
from sorlens.sources import sinks
from sorlens.sources.tables import empty_table

# Files taken per micro-batch; bounds the work of one batch.
MAX_FILES_PER_TRIGGER = 64


def read_stream(spark: SparkSession, source_dir: str, schema: StructType, max_files: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """A Parquet folder as a stream of arriving files, oldest first, with a declared schema."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(source_dir)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_prepare_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append the prepared working-table rows of newly arrived raw files to ``table_dir``.

    The table is laid out by platform and version and carries the declared
    ten-column schema. Read it with :func:`read_streamed_table`.
    """
    raw = read_stream(spark, source_dir, RAW_ROWS_SCHEMA)
    rows = conform(prepare.prepare_working_table(raw), WORKING_TABLE_SCHEMA)
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("platform_name", "api_version")
    )
    return _trigger(writer, available_now, interval).start(table_dir)


def read_streamed_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The committed rows of a streamed working table, in declared column order."""
    return conform(spark.read.schema(WORKING_TABLE_SCHEMA).parquet(table_dir), WORKING_TABLE_SCHEMA)


def _publisher(out_root: str):
    """A ``foreachBatch`` function publishing each batch's full result as a version."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        version = f"batch-{batch_id:012d}-{uuid.uuid4().hex[:12]}"
        batch.write.mode("errorifexists").parquet(os.path.join(out_root, version))
        sinks.publish(batch.sparkSession, out_root, version)

    return publish


def read_published(spark: SparkSession, out_root: str, schema: StructType | str) -> DataFrame:
    """The latest published result of a streaming report (empty before the first batch)."""
    path = sinks.current_version(spark, out_root)
    if path is None:
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path)


MONTHLY_COUNTS_SCHEMA = "platform string, month date, row_count bigint"


def monthly_counts_stream(rows: DataFrame) -> DataFrame:
    """Running rows per lower-case canonical platform and month of application date."""
    return rows.groupBy(
        F.lower(canonical_platform()).alias("platform"), month_start("application_date").alias("month")
    ).agg(F.count(F.lit(1)).alias("row_count"))


def start_monthly_counts_stream(
    spark: SparkSession,
    source_dir: str,
    out_root: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep monthly row counts per platform current while working-table rows arrive."""
    counts = monthly_counts_stream(read_stream(spark, source_dir, WORKING_TABLE_SCHEMA))
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_publisher(out_root))
    )
    return _trigger(writer, available_now, interval).start()


DATE_AUDIT_SCHEMA = (
    "platform string, total bigint, null bigint, equal bigint, different bigint, "
    "null_pct double, equal_pct double, diff_pct double"
)


def date_audit_stream(rows: DataFrame) -> DataFrame:
    """Running content-date audit per platform with at least one row."""
    typed = A.typed_rows(rows).withColumn("status", A.status_column())
    counts = typed.groupBy("platform").agg(
        F.count_if(F.col("status").isNotNull()).alias("total"),
        F.count_if(F.col("status") == F.lit("null")).alias("null"),
        F.count_if(F.col("status") == F.lit("equal")).alias("equal"),
        F.count_if(F.col("status") == F.lit("different")).alias("different"),
    )
    return A.with_shares(counts, ["platform"])


def start_date_audit_stream(
    spark: SparkSession,
    source_dir: str,
    out_root: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the content-date audit current while archive rows arrive."""
    audit = date_audit_stream(read_stream(spark, source_dir, ARCHIVE_ROWS_SCHEMA))
    writer = (
        audit.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_publisher(out_root))
    )
    return _trigger(writer, available_now, interval).start()
