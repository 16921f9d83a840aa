"""Distributed reader for daily CSV dumps packed as nested zip archives.

Layout: ``<root>/<platform>/<name>.zip`` holding ``*.csv.zip`` members, each
holding one or more ``*.csv`` files (a plain ``.csv`` member is read as well).
Other members (checksums, read-me files, partial downloads) are skipped.

Spark has no zip reader, so tasks open the archives themselves. The listing is a
Spark file source that reads no content. A first job reads the archives' central
directories, and the members found there are dealt to tasks, so an archive with many
members is read by several tasks. Each task streams its members through Arrow's CSV
reader, which keeps quoted line breaks intact and tells an empty unquoted field, read
as null, from a quoted empty text. No member is ever held whole in memory. Column
types are declared, never inferred: every CSV field is read as text, and typing
happens afterwards in Spark.

Damage never stops a run. Records with a wrong number of fields, members that cannot
be read to their end and archives that cannot be opened are listed with the reason.
"""

from __future__ import annotations

import zipfile
import zlib
from collections.abc import Iterator, Sequence
from typing import IO
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.csv as pacsv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sorlens import defaults
from sorlens.operators.lookup import bounded_broadcast
from sorlens.schema import ARCHIVE_CSV_COLUMNS
from sorlens.session import materialize
from sorlens.sources.files import open_path

# Bytes of CSV text parsed at once; no single record may be longer.
BLOCK_BYTES = 16 << 20

# Archives whose central directory one task reads, and zipped bytes and members that one task reads.
ARCHIVES_PER_TASK = 64
BYTES_PER_TASK = 64 << 20
MEMBERS_PER_TASK = 64

# Reasons for which records, members and archives are rejected.
TOO_FEW, TOO_MANY = "too_few_fields", "too_many_fields"
BAD_MEMBER, BAD_ARCHIVE = "unreadable_member", "unreadable_archive"

# Errors that lie in the data. Others, such as a lost connection, fail the task, which is then tried again.
DAMAGE = (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, pa.ArrowInvalid)


def list_archives(spark: SparkSession, root: str) -> DataFrame:
    """Paths and sizes of all ``*.zip`` archives under ``root``; contents are not read."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length")
    )


def _relative(path: str, root: str) -> str:
    """``path`` relative to the archive root, with ``/`` separators."""
    full = urlparse(path).path
    base = urlparse(root).path.rstrip("/") + "/"
    idx = full.find(base)
    return full[idx + len(base) :] if idx >= 0 else full.lstrip("/")


def _members(listing: DataFrame, root: str) -> DataFrame:
    """(path, archive_path, member_name, member_bytes) of every member; an archive that can't be opened has one row without a member."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path in batch.column("path").to_pylist():
                archive = _relative(path, root)
                try:
                    with open_path(path) as handle, zipfile.ZipFile(handle) as outer:
                        found += [(path, archive, info.filename, info.file_size) for info in outer.infolist()]
                except DAMAGE:
                    found.append((path, archive, None, None))
            columns = zip(*found) if found else [()] * 4
            arrays = [pa.array(column, kind) for column, kind in zip(columns, [pa.string()] * 3 + [pa.int64()])]
            yield pa.RecordBatch.from_arrays(arrays, ["path", "archive_path", "member_name", "member_bytes"])

    tasks = max(1, -(-listing.count() // ARCHIVES_PER_TASK))
    schema = "path string, archive_path string, member_name string, member_bytes bigint"
    return listing.select("path").repartition(tasks, "path").mapInArrow(read, schema)


def archive_members(spark: SparkSession, root: str) -> DataFrame:
    """Every member of every archive under ``root`` with its uncompressed size.

    Reads only the archives' central directories. Archives that can't be opened have no members.
    """
    return _members(list_archives(spark, root), root).where("member_name is not null").drop("path")


def _csv_records(stream: IO[bytes], columns: Sequence[str], start: int) -> Iterator[tuple[np.ndarray, list | None, list]]:
    """Batches of (record numbers, wanted columns, rejected records as (number, fields, reason)).

    Numbers continue from ``start`` and count rejected records too. An empty
    unquoted field is null and a quoted empty field is an empty string; a column
    missing from the header gives null. A record whose number of fields
    differs from the header's is rejected.
    """
    if not stream.peek(1):
        return
    rejected: list[tuple[int, int, str]] = []

    def reject(row: pacsv.InvalidRow) -> str:
        # Rows are numbered from 1, which is the header.
        reason = TOO_FEW if row.actual_columns < row.expected_columns else TOO_MANY
        rejected.append((start + row.number - 1, row.actual_columns, reason))
        return "skip"

    reader = pacsv.open_csv(
        stream,
        pacsv.ReadOptions(block_size=BLOCK_BYTES, use_threads=False),  # rows have numbers only without threads
        pacsv.ParseOptions(newlines_in_values=True, invalid_row_handler=reject),
        pacsv.ConvertOptions(
            column_types=dict.fromkeys(columns, pa.string()), include_columns=list(columns), include_missing_columns=True,
            null_values=[""], strings_can_be_null=True, quoted_strings_can_be_null=False,
        ),
    )
    last = start
    for rows in reader:
        # The reader may be ahead: records rejected beyond this batch wait for the next one.
        gaps = np.array([each[0] for each in rejected], np.int64)
        numbers = np.setdiff1d(np.arange(last + 1, last + 1 + rows.num_rows + len(gaps)), gaps)[: rows.num_rows]
        last = int(numbers[-1]) if len(numbers) else last
        passed = sum(each[0] <= last for each in rejected)
        yield numbers, rows.columns, rejected[:passed]
        del rejected[:passed]
    yield np.array([], np.int64), None, rejected


def _member_records(outer: zipfile.ZipFile, member: str, columns: Sequence[str]) -> Iterator[tuple[np.ndarray, list | None, list]]:
    """Records of one outer-archive member: a ``.csv.zip`` (all its CSVs in order) or a ``.csv``."""
    with outer.open(member) as raw:
        if not member.endswith(".csv.zip"):
            yield from _csv_records(raw, columns, 0)
            return
        with zipfile.ZipFile(raw) as inner:
            last = 0
            for name in inner.namelist():
                if name.endswith(".csv"):
                    start = last
                    with inner.open(name) as file:
                        for numbers, values, rejected in _csv_records(file, columns, start):
                            last = max([last, *numbers[-1:].tolist(), *(each[0] for each in rejected[-1:])])
                            yield numbers, values, rejected


def _read_members(columns: Sequence[str]):
    names = ["archive_path", "member_name", "record_no", *columns, "fields", "reason"]

    def batch_of(archive: str, member: str | None, numbers, values=None, fields=None, reasons=None) -> pa.RecordBatch:
        size = len(numbers)
        texts = [pa.array([text] * size, pa.string()) for text in (archive, member)]
        ends = [pa.array(fields or [None] * size, pa.int32()), pa.array(reasons or [None] * size, pa.string())]
        return pa.RecordBatch.from_arrays([*texts, pa.array(numbers, pa.int64()), *(values or [pa.nulls(size, pa.string())] * len(columns)), *ends], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            archive, member = row["archive_path"], row["member_name"]
            if member is None:
                yield batch_of(archive, None, [None], reasons=[BAD_ARCHIVE])
                continue
            try:
                with open_path(row["path"]) as handle, zipfile.ZipFile(handle) as outer:
                    for numbers, values, rejected in _member_records(outer, member, columns):
                        if len(numbers):
                            yield batch_of(archive, member, numbers, values)
                        if rejected:
                            places, fields, reasons = zip(*rejected)
                            yield batch_of(archive, member, places, None, fields, reasons)
            except DAMAGE:
                yield batch_of(archive, member, [None], reasons=[BAD_MEMBER])

    return read


def ingest_archives(
    spark: SparkSession, root: str, columns: Sequence[str] = ARCHIVE_CSV_COLUMNS, chosen: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read every CSV inside the archives under ``root``; return its records and what could not be used.

    Records have ``archive_path`` (relative to ``root``), ``member_name``,
    ``record_no`` (1-based record number within the member) and the wanted CSV
    columns as text. The second table has ``archive_path``, ``member_name``,
    ``record_no``, ``fields`` and ``reason``: one row for each record with a wrong
    number of fields, for each member that can't be read to its end, whose
    records are all left out, and for each archive that can't be opened. With
    ``chosen``, only the archives whose ``archive_path`` it lists are opened.

    Everything read is first written to the work folder, since only the end of a
    member shows whether its records count.
    """
    listing = list_archives(spark, root)
    if chosen is not None:
        listing = listing.withColumn("archive_path", F.substring_index("path", "/", -2)).join(chosen, "archive_path", "left_semi")
    members = materialize(_members(listing, root), "archive-members")
    csv = [F.col("member_name").endswith(suffix) for suffix in defaults.CSV_MEMBER_SUFFIXES]
    members = members.where(F.col("member_name").isNull() | csv[0] | csv[1])
    size = members.agg(F.count(F.lit(1)).alias("members"), F.coalesce(F.sum("member_bytes"), F.lit(0)).alias("bytes")).first()
    tasks = max(1, -(-size["members"] // MEMBERS_PER_TASK), -(-size["bytes"] // BYTES_PER_TASK))
    fields = ", ".join(f"`{c}` string" for c in columns)
    schema = f"archive_path string, member_name string, record_no bigint, {fields}, fields int, reason string"
    read = materialize(members.repartition(tasks, "path", "member_name").mapInArrow(_read_members(list(columns)), schema), "archive-records")
    whole = F.col("reason").isin(BAD_MEMBER, BAD_ARCHIVE)
    bad_members = bounded_broadcast(read.where(F.col("reason") == BAD_MEMBER).select("archive_path", "member_name").distinct())
    usable = read.where(~F.coalesce(whole, F.lit(False))).join(bad_members, ["archive_path", "member_name"], "left_anti")
    place = ["archive_path", "member_name", "record_no"]
    rejected = usable.where("reason is not null").unionByName(read.where(whole)).select(*place, "fields", "reason")
    return usable.where("reason is null").select(*place, *columns), rejected


def read_archives(
    spark: SparkSession, root: str, columns: Sequence[str] = ARCHIVE_CSV_COLUMNS, chosen: DataFrame | None = None
) -> DataFrame:
    """The usable records of :func:`ingest_archives` alone."""
    return ingest_archives(spark, root, columns, chosen)[0]
