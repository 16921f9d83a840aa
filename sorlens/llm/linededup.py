"""Remove lines that many documents repeat, through a minimal perfect hash index.

Hashes of repeated lines are dealt into shards. Each shard is a minimal perfect
hash function, which gives every one of its hashes an own slot without storing
keys, over flat arrays of fingerprints, document counts and last documents.
Documents probe these arrays as they are read; their lines are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sorlens.llm.arrow import pieces
from sorlens.session import materialize

BLANKS = b" \t\n\x0b\f\r"
SHARD_COLUMNS = "shard long, sizes array<int>, bits binary, fingerprints binary, counts binary, last binary"
NO_ID = -(1 << 63)  # stands for a missing doc_id, below all others


def line_hash(line: bytes, min_chars: int) -> int | None:
    """Hash of the line's key: stripped, A-Z in lower case; None if it has under ``min_chars`` characters."""
    key = line.strip(BLANKS).lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return xxh64_intdigest(key)


def slots(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (hashes ^ np.uint64(0x9E3779B97F4A7C15 * (level + 1) & (1 << 64) - 1)) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed ^ mixed >> np.uint64(32)) % np.uint64(size)


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit integers.

    On each level the hashes that have a slot to themselves take it; the others
    go on to the next level. A hash's number is the count of taken slots before its own.
    """

    def __init__(self, sizes: list[int], bits: bytes):
        self.sizes = sizes
        self.words = np.frombuffer(bits, "<u8")
        self.before = np.cumsum([0, *np.bitwise_count(self.words)])

    @classmethod
    def build(cls, hashes: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(hashes):
            size = -(-2 * len(hashes) // 64) * 64
            at = slots(hashes, len(sizes), size)
            alone = np.bincount(at.astype(np.int64), minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(alone, bitorder="little").tobytes())
            hashes = hashes[~alone[at]]
        return cls(sizes, b"".join(levels))

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each hash; any number or -1 for one that was not built in."""
        found, start = np.full(len(hashes), -1), 0
        for level, size in enumerate(self.sizes):
            at = slots(hashes, level, size) + np.uint64(start)
            word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            taken = (self.words[word] >> bit & np.uint64(1) == 1) & (found < 0)
            below = np.bitwise_count(self.words[word] & (np.uint64(1) << bit) - np.uint64(1))
            found = np.where(taken, self.before[word] + below, found)
            start += size
        return found


def repeated_line_index(docs: DataFrame, min_chars: int, min_docs: int, shard_keys: int = 1_000_000) -> DataFrame:
    """One row per shard: the perfect hash and its arrays, over the lines of at least ``min_docs`` documents."""

    def hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                found = {line_hash(line, min_chars) for line in (text or "").encode().split(b"\n")} - {None}
                rows += [(h, NO_ID if doc_id is None else doc_id) for h in found]
            arrays = np.array([h for h, _ in rows], np.uint64).view(np.int64), np.array([d for _, d in rows], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], ["hash", "doc_id"])

    lines = docs.select("doc_id", "text").mapInArrow(hashes, "hash long, doc_id long")
    counted = lines.groupBy("hash").agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("last"))
    repeated = materialize(counted.where(F.col("docs") >= min_docs), "repeated-lines")
    shards = max(1, -(-repeated.count() // shard_keys))

    def index(shard: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows["hash"].to_numpy().view(np.uint64)
        numbers = PerfectHash.build(keys)
        order = np.argsort(numbers(keys))
        arrays = [keys[order], np.minimum(rows["docs"].to_numpy()[order], 2**32 - 1).astype("<u4"), rows["last"].to_numpy()[order]]
        row = [int(shard[0]), numbers.sizes, numbers.words.tobytes(), *(a.tobytes() for a in arrays)]
        return pd.DataFrame([row], columns=["shard", "sizes", "bits", "fingerprints", "counts", "last"])

    dealt = repeated.withColumn("shard", F.pmod("hash", F.lit(shards)))
    return materialize(dealt.groupBy("shard").applyInPandas(index, SHARD_COLUMNS), "line-index").withColumn("shards", F.lit(shards))


class LineIndex:
    """Some shards of the index, probed with arrays of line hashes."""

    def __init__(self, rows: list):
        self.shards = rows[0]["shards"] if rows else 1
        self.parts = {
            r["shard"]: (PerfectHash(r["sizes"], r["bits"]), np.frombuffer(r["fingerprints"], "<u8"), np.frombuffer(r["last"], "<i8"))
            for r in rows
        }

    def repeated(self, hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Whether each line is a repeated one and its document is not the last that holds it."""
        gone, shard = np.zeros(len(hashes), bool), hashes.view(np.int64) % self.shards
        for number, (perfect, fingerprints, last) in self.parts.items():
            mine = np.flatnonzero(shard == number)
            at = perfect(hashes[mine])
            gone[mine] = (at >= 0) & (fingerprints[at] == hashes[mine]) & (last[at] != doc_ids[mine])
        return gone


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, dropped: str | None = None, pass_bytes: int = 128 << 20) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold, but for the largest doc_id with each.

    Lines are compared stripped and with A-Z in lower case; those under
    ``min_chars`` characters always stay. The other lines stay as they are,
    joined by line breaks; a text that loses all its lines becomes empty and null
    stays null. ``dropped`` names a column for the number of removed lines.
    Rows without a doc_id count as documents, and as the smallest id.

    Tasks receive the index in groups of shards of at most ``pass_bytes`` (or one
    shard). If there are more groups, documents pass through one after the other,
    so a worker's memory does not grow with the number of repeated lines.
    """
    index = repeated_line_index(docs, min_chars, min_docs)
    groups, room = [[]], pass_bytes
    for shard, size in sorted(tuple(r) for r in index.select("shard", F.octet_length("fingerprints") * 3).collect()):
        if groups[-1] and size > room:
            groups.append([])
            room = pass_bytes
        groups[-1].append(shard)
        room -= size
    counting = dropped or "lines dropped"
    out = docs.withColumn(counting, F.lit(0).cast("long"))
    for number, group in enumerate(groups):
        if number:
            out = materialize(out, "fewer-lines")
        rows = index.where(F.col("shard").isin(group)).drop("counts").collect()
        out = out.mapInArrow(_without(docs.sparkSession.sparkContext.broadcast(rows), min_chars, counting), out.schema)
    return out if dropped else out.drop(counting)


def _without(rows, min_chars: int, counting: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LineIndex(rows.value)
        for batch in pieces(batches):
            found = batch.column("text").to_pylist()
            lines = [(text or "").encode().split(b"\n") for text in found]
            keys = [(row, at, h) for row, each in enumerate(lines) for at, line in enumerate(each) if (h := line_hash(line, min_chars)) is not None]
            ids = np.array([NO_ID if i is None else i for i in batch.column("doc_id").to_pylist()], np.int64)
            row = np.array([k[0] for k in keys], np.int64)
            gone = index.repeated(np.array([k[2] for k in keys], np.uint64), ids[row])
            lost: dict[int, set[int]] = {}
            for k in np.flatnonzero(gone):
                lost.setdefault(keys[k][0], set()).add(keys[k][1])
            for at, which in lost.items():
                found[at] = b"\n".join(line for k, line in enumerate(lines[at]) if k not in which).decode()
            counts = np.array(batch.column(counting)) + [len(lost.get(at, ())) for at in range(len(found))]
            new = {"text": pa.array(found, batch.schema.field("text").type), counting: pa.array(counts, pa.int64())}
            yield pa.RecordBatch.from_arrays([new.get(name, batch.column(k)) for k, name in enumerate(batch.schema.names)], schema=batch.schema)

    return run
