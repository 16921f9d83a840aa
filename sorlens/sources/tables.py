"""Readers for the named Parquet tables of a data folder."""

from __future__ import annotations

import os
import warnings
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sorlens.operators.prepare import tag_platform, union_platforms
from sorlens.sources.sinks import path_exists

# Tables of the data model, as stored under a data folder.
RAW_ROWS = "dump_rows"
DUMP_FILES = "dump_files"
DECISIONS = "decisions"
ARCHIVE_ROWS = "archive_rows"
ARCHIVE_MEMBERS = "archive_members"
TAXONOMY = "taxonomy"
AUDIENCE = "audience"
AUDIENCE_SECOND_HALF = "audience_h2"
ANOMALY_RULES = "anomaly_rules"


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under the data folder ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazy Parquet scan of one named table."""
    return spark.read.parquet(table_path(root, name))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """A table with ``schema`` and no rows, built on the JVM side (no Python tasks run)."""
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in struct.fields])


def available_inputs(spark: SparkSession, inputs: Mapping[str, str]) -> dict[str, str]:
    """The platform inputs ``{platform: path}`` that exist; each missing one gives a warning that names it."""
    found = {platform: path for platform, path in inputs.items() if path_exists(spark, path)}
    for platform in inputs.keys() - found.keys():
        warnings.warn(f"missing platform input: {platform} ({inputs[platform]})", stacklevel=2)
    return found


def read_platform_inputs(spark: SparkSession, inputs: Mapping[str, str], on_missing: str = "error") -> DataFrame:
    """Statement tables given one per platform, ``{platform: path}``, as one table.

    Every row is tagged with the name of its input. An input without an
    ``api_version`` column is an error that names it, and so is one that does not
    exist. With ``on_missing="skip"`` the latter gives a warning and no rows, as
    long as any input exists.
    """
    if on_missing not in ("error", "skip"):
        raise ValueError(f"on_missing must be 'error' or 'skip', not {on_missing!r}")
    found = available_inputs(spark, inputs) if on_missing == "skip" else inputs
    missing = [f"{platform} ({path})" for platform, path in inputs.items() if not found or on_missing == "error" and not path_exists(spark, path)]
    if missing:
        raise FileNotFoundError("missing platform inputs: " + ", ".join(missing))
    tables = {platform: spark.read.parquet(path) for platform, path in found.items()}
    untagged = [platform for platform, table in tables.items() if "api_version" not in table.columns]
    if untagged:
        raise ValueError("platform inputs without api_version: " + ", ".join(untagged))
    return union_platforms([tag_platform(table, platform) for platform, table in tables.items()])
