"""How many different ids a platform has published, followed day by day through stored sketches.

A HyperLogLog sketch estimates a number of distinct values from a few kilobytes,
and the sketches of several days merge into that of all of them. A new day
therefore needs its own rows and the stored sketches, not the earlier rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sorlens.operators.lookup import bounded_broadcast

# Log2 of the number of registers of a sketch: a standard error of 0.8%, in 16 KB.
PRECISION = 14

KEYS = ("platform_slug", "dump_day")


def summarize_days(files: DataFrame, rows: DataFrame, key: str = "uuid") -> DataFrame:
    """Per platform and dump day of the listed files: ``day_rows`` and a sketch of the ids; null for a day without rows."""
    placed = rows.select(F.col("dump_file").alias("file_path"), key).join(bounded_broadcast(files.select("file_path", *KEYS)), "file_path")
    counted = placed.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("day_rows"), F.hll_sketch_agg(key, PRECISION).alias("ids"))
    return files.select(*KEYS).distinct().join(counted, list(KEYS), "left").select(*KEYS, F.coalesce("day_rows", F.lit(0)).alias("day_rows"), "ids")


def distinct_so_far(days: DataFrame) -> DataFrame:
    """Rows and estimated distinct ids of each day, and of all days of the platform up to it."""
    until = Window.partitionBy("platform_slug").orderBy("dump_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = days.withColumn("total_rows", F.sum("day_rows").over(until)).withColumn("all_ids", F.hll_union_agg("ids").over(until))

    def estimate(sketch: str, rows: str) -> F.Column:
        return F.when(F.col(rows) > 0, F.hll_sketch_estimate(sketch)).otherwise(0).cast("bigint")

    return totals.select(
        *KEYS, "day_rows", estimate("ids", "day_rows").alias("day_ids"), "total_rows", estimate("all_ids", "total_rows").alias("total_ids")
    )
