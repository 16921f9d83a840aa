"""Spark session settings and the shared work folder.

Jobs that write intermediate or published tables put them under the folder the
cluster names in ``spark.checkpoint.dir``, which must be shared storage visible
to every executor. Only a local-mode session without that setting gets a fresh
temporary folder, so tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: zoneless dates read in UTC, adaptive execution
# to coalesce small shuffles and split skewed ones at run time.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "sorlens",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the package's settings.

    On a cluster, size ``shuffle_partitions`` so that one shuffle partition
    holds roughly 100-200 MB; adaptive execution then coalesces small ones.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(SESSION_SETTINGS)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staged tables and reports.

    Taken from ``spark.checkpoint.dir``. A local-mode session without it gets a
    new temporary folder, which is then registered as the checkpoint folder.
    A cluster session without it is an error: a machine-local folder would not
    be visible to other executors and would not survive their loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(for example an object-store or HDFS path) before running jobs"
        )
    root = tempfile.mkdtemp(prefix="sorlens-")
    spark.conf.set("spark.checkpoint.dir", root)
    try:
        spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this run, under the work root.

    The folder is not created here; Spark writers create it on first write.
    """
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written under the shared work folder and read back.

    Used for small intermediate results that a job reads more than once: the
    upstream work runs once, and a lost executor never forces it to run again.
    Unlike ``Dataset.checkpoint``, writing a table does not compute ``df`` twice.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
