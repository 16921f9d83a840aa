"""Near-duplicate groups by SimHash fingerprints.

A fingerprint has 64 bits, one for each bit position of the hashes of a text's
word shingles. Texts whose fingerprints differ in at most ``max_bits`` bits are
linked, and linked texts form a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sorlens.llm.arrow import pieces, texts
from sorlens.session import materialize

SEED = 42
BITS = 64
# Hashes unpacked into single bits at once, which bounds a worker's memory on long texts.
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle_words: int) -> int:
    """64-bit SimHash of the lower-cased (A-Z) words' shingles; 0 for a text without words."""
    words = text.encode().lower().split()  # bytes: only ASCII letters and white space count
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter((xxh64_intdigest(b" ".join(s), SEED) for s in shingles), dtype="<u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[start : start + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, bits) of every row; a null text counts as empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            bits = np.array([fingerprint(t, shingle_words) for t in texts(batch, "text")], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits)], ["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, bits long")


def signed(mask: int) -> int:
    """A 64-bit mask as Spark's signed integer."""
    return mask - (1 << BITS) if mask >> BITS - 1 else mask


def free_masks(segments: int, max_bits: int) -> list[int]:
    """Masks of every choice of ``max_bits`` of the segments that a fingerprint is cut into."""
    ends = [BITS * k // segments for k in range(segments + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(ends, ends[1:])]
    return [sum(chosen) for chosen in combinations(parts, max_bits)]


def near_links(distinct: DataFrame, max_bits: int = 2, segments: int | None = None) -> DataFrame:
    """Links (node, other) that join all fingerprints within ``max_bits`` (1 or 2) bits of each other.

    ``distinct`` has one row per fingerprint: bits and node. Multi-index hashing:
    bits that differ lie in at most ``max_bits`` segments, so for each choice of
    that many segments there is a table keyed by all others, and near fingerprints
    share a key in one of them. Most keys hold one fingerprint and go no further.
    For the rest, the values within one bit are enumerated in the segments left
    out of a shared key, and fingerprints that meet at a value are verified by their
    complete distance to its smallest node. Two that differ in two bits meet
    where one of these is flipped, so no link is missed, and no value has more than
    64 neighbours, so no group grows with the data, however many near copies there are.

    By default there are as many ``segments`` as it takes for keys to be longer
    than the number of fingerprints, so that few are shared by chance.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    if segments is None:
        needed = distinct.count().bit_length() + 3
        segments = next(m for m in range(max_bits + 2, BITS + 1) if BITS * (m - max_bits) // m >= min(needed, 48))
    tables = [
        F.struct(F.lit(signed(free)).alias("free"), F.col("bits").bitwiseAND(F.lit(signed(~free & (1 << BITS) - 1))).alias("key"))
        for free in free_masks(segments, max_bits)
    ]
    keyed = distinct.select("bits", "node", F.inline(F.array(*tables)))
    shared = keyed.groupBy("free", "key").agg(F.count(F.lit(1)).alias("held")).where("held > 1").drop("held")
    near = keyed.join(shared, ["free", "key"], "left_semi").groupBy("bits", "node").agg(F.bit_or("free").alias("free"))
    single = F.array(*[F.lit(signed(1 << bit)) for bit in range(BITS)])
    flips = F.filter(single, lambda bit: bit.bitwiseAND(F.col("free")) != 0)
    ball = F.concat(F.array("bits"), F.transform(flips, lambda bit: bit.bitwiseXOR(F.col("bits"))))
    entries = near.select("bits", "node", F.explode(ball).alias("entry"))
    if max_bits == 1:  # one side of a pair is then the entry itself
        entries = entries.join(distinct.select(F.col("bits").alias("entry")), "entry", "left_semi")
    first = F.min(F.struct("node", "bits")).over(Window.partitionBy("entry"))
    matched = entries.select("node", "bits", first.alias("first")).where(F.col("node") != F.col("first.node"))
    close = F.bit_count(F.col("bits").bitwiseXOR(F.col("first.bits"))) <= 2
    return matched.where(close).select("node", F.col("first.node").alias("other")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node; a component is named by its smallest node.

    Each round takes the smallest label among a node's neighbours and then that
    label's own label, which halves long chains. Rounds are written to the shared
    work folder, so nothing is computed again when an executor is lost.
    """
    both = materialize(links.union(links.select("other", "node")).distinct(), "links")
    labels = both.groupBy("node").agg(F.least("node", F.min("other")).alias("component"))
    labels = materialize(labels, "labels")
    while True:
        beside = both.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("component").alias("beside"))
        lower = labels.join(beside, "node").select("node", F.col("component").alias("was"), F.least("component", "beside").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("component").alias("further"))
        following = lower.join(jump, "label").select("node", "was", F.least("label", "further").alias("component"))
        following = materialize(following, "labels")
        changed = not following.where("was != component").isEmpty()
        labels = following.select("node", "component")
        if not changed:
            return labels


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int = 2) -> DataFrame:
    """(doc_id, bits, component_id) of every row; the component is the smallest doc_id reachable over links.

    Texts without words share fingerprint 0 and are linked like any others. Copies
    are grouped before links are sought, so a text that makes up a large part of
    all rows costs no more than a single one. Rows without a doc_id take part, but
    never name a component unless all its rows lack one (then it is null).
    """
    marked = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct = materialize(marked.groupBy("bits").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    found = components(near_links(distinct.where("node is not null"), max_bits))
    named = distinct.join(found, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    # Written first, so that the join can split a fingerprint that many rows share.
    return marked.join(materialize(named, "named"), "bits").select("doc_id", "bits", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id.

    Rows without a doc_id stay. Rows that repeat a doc_id count as one document,
    of which one row stays.
    """
    groups = materialize(near_duplicates(docs, shingle_words, max_bits), "groups").where("doc_id is not null")
    ids = groups.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"), F.min("component_id").alias("first"))
    gone = ids.where("first != doc_id or rows > 1").select("doc_id")
    repeated = ids.where("first = doc_id and rows > 1").select("doc_id")
    single = docs.join(gone, "doc_id", "left_anti")
    return single.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)
