"""Audit how text filters interact: what each removes in every order of application.

A finite-state transducer reads the UTF-8 bytes of all texts once. A table maps its
state (between words or in a word) and the next byte to the signs to count: word
beginnings, capitals, code points and symbols. The state after a byte follows from
that byte alone, so whole batches are looked up at once. The words that it marks
off go into a hash table, which compares words of equal hash byte for byte.

Every filter's verdict on a text is found once. Orders of application are then
counted from the number of documents for each set of failed filters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sorlens.llm.arrow import pieces
from sorlens.llm.linededup import NO_ID
from sorlens.session import materialize

FILTERS = "ABCDE"
WORD, CAPITAL, POINT, SYMBOL, INSIDE = 1, 2, 4, 8, 16


def transducer(symbols: bytes = b"#$%&*|") -> np.ndarray:
    """Output of each (state, byte); INSIDE is also the state that follows."""
    table = np.zeros((2, 256), np.uint8)
    for byte in range(256):
        inside = 0 if byte in b" \t\n\x0b\f\r" else INSIDE
        out = inside | CAPITAL * (65 <= byte <= 90) | POINT * (byte & 0xC0 != 0x80) | SYMBOL * (byte in symbols)
        table[:, byte] = out | WORD * bool(inside), out
    return table


def measure_texts(column: pa.StringArray, table: np.ndarray) -> np.ndarray:
    """Rows of words, distinct words, capitals, code points and symbols, one column a text; null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = memoryview(column.buffers()[2] or b"")[offsets[0] : offsets[-1]]
    codes, offsets = np.frombuffer(data, np.uint8), offsets - offsets[0]
    state = np.zeros(len(codes) + 1, np.uint8)
    state[1:] = table[0, codes] // INSIDE
    state[offsets] = 0  # every text begins between words
    out = table[state[:-1], codes]
    marks = [np.searchsorted(np.flatnonzero(out & sign), offsets) for sign in (WORD, CAPITAL, POINT, SYMBOL)]
    begins = np.flatnonzero(out & WORD)
    ends = np.flatnonzero((out & INSIDE > 0) & (state[1:] == 0)) + 1
    # ``state`` holds 0 behind a word's last byte only at the end of its text; blanks end the others.
    blanks = np.flatnonzero((out & INSIDE == 0) & (state[:-1] == 1))
    ends = np.sort(np.concatenate([ends, blanks])).tolist()
    begins, whole = begins.tolist(), bytes(data)
    distinct = [len({whole[a:b] for a, b in zip(begins[i:j], ends[i:j])}) for i, j in zip(marks[0][:-1], marks[0][1:])]
    counts = [np.diff(mark) for mark in marks]
    return np.stack([counts[0], np.array(distinct, np.int64), *counts[1:]])


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, text_key, failed) of every row: the filters A to D that its text fails, one bit each."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = transducer()
        for batch in pieces(batches):
            words, distinct, capitals, points, symbols = measure_texts(batch.column("text"), table)
            fails = [words < 200, 100 * distinct < 50 * words, 100 * capitals > 3 * points, symbols > 0]
            failed = sum(fail.astype(np.int32) << bit for bit, fail in enumerate(fails))
            columns = [batch.column(name) for name in ("doc_id", "part", "text_key")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(failed, pa.int32())], ["doc_id", "part", "text_key", "failed"])

    text, part = F.coalesce("text", F.lit("")), F.coalesce("lang", F.lit(""))
    rows = docs.select("doc_id", part.alias("part"), F.unhex(F.sha2(text, 256)).alias("text_key"), text.alias("text"))
    return rows.mapInArrow(run, "doc_id long, part string, text_key binary, failed int")


def verdict_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part and set of failed filters A to E, with how many are labelled good and toxic."""
    judged = failed_filters(docs).withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    judged = materialize(judged.groupBy("doc_id", "part", "text_key", "failed").agg(F.count(F.lit(1)).alias("n")), "failed-filters")
    # Joined by text and document, so that a text with very many copies is spread over tasks.
    firsts = judged.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    repeated = F.when(F.col("first"), 0).otherwise(1 << FILTERS.index("E"))
    judged = judged.join(firsts, ["text_key", "doc_id"], "left").withColumn("failed", F.col("failed").bitwiseOR(repeated))
    marks = [F.coalesce(F.max(F.col(name) == 1), F.lit(False)).cast("int").alias(name) for name in ("quality", "toxic")]
    marked = judged.join(labels.groupBy("doc_id").agg(*marks), "doc_id", "left")
    labelled = [F.coalesce(F.sum(F.col(name) * F.col("n")), F.lit(0)).alias(name) for name in ("quality", "toxic")]
    return marked.groupBy("part", "failed").agg(F.sum("n").alias("n"), *labelled)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of five text filters removes, for every order of applying them and every language.

    A text fails A with under 200 words, B if under half its words are distinct, C if
    over 3% of its code points are capitals A-Z, D if it holds one of ``#$%&*|``,
    and E if a smaller doc_id has the same text, removed or not. A null text counts as
    empty. A row without a doc_id counts as the smallest; rows that share a
    doc_id don't repeat each other. Repeated labels count once, as 1 if any of them is 1.

    Returns one row per ``part`` (language, null as an empty string),
    ``filter_order`` and ``step``: documents ``kept`` after the step, ``removed``
    in it, ``redundant`` (failing its filter but gone before), ``unique_fails``
    (failing no other filter), ``good_lost`` and ``toxic_lost`` (removed here and so
    labelled), and ``shapley``, the filter's removals summed over all orders. An
    empty table gives no rows.
    """
    counts = materialize(verdict_counts(docs, labels), "filter-verdicts")
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    steps = F.array(*map(F.lit, range(1, len(FILTERS) + 1)))
    every = counts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(steps))
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    bits = F.create_map(*[F.lit(x) for bit, name in enumerate(FILTERS) for x in (name, 1 << bit)])
    before = F.aggregate(F.sequence(F.lit(0), F.col("step") - 1), F.lit(0), lambda total, k: total + F.when(k > 0, bits[F.substring("filter_order", k, F.lit(1))]).otherwise(0))
    every = every.withColumn("own", bits[letter]).withColumn("before", before)
    fails, gone = F.col("failed").bitwiseAND(F.col("own")) != 0, F.col("failed").bitwiseAND(F.col("before")) != 0

    def total(which, of: str = "n"):
        return F.coalesce(F.sum(F.when(which, F.col(of))), F.lit(0)).cast("long")

    audit = every.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(fails & ~gone, "quality").alias("good_lost"), total(fails & ~gone, "toxic").alias("toxic_lost"),
    )
    return audit.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", letter)))
