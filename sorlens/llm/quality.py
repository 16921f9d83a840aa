"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

Each text is described by a few counts. For every language and source, a minimum
covariance determinant estimate finds the centre and spread of the bulk of its
texts, and texts too far from it by Mahalanobis distance are rejected. Small
sources are judged by their whole language, and small languages by all texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sorlens.llm.arrow import pieces, texts
from sorlens.operators.lookup import bounded_broadcast
from sorlens.session import materialize

SYMBOLS = re.compile(rb"[#*$%&|<>]")
WINDOW = 8
# Odd multipliers, one for each place in a window of words.
PLACES = np.random.default_rng(8).integers(1, 1 << 63, WINDOW, np.uint64) * np.uint64(2) + np.uint64(1)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of eight words found twice or more in the text."""
    places = len(words) - WINDOW + 1
    if places < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = sum(hashes[k : k + places] * PLACES[k] for k in range(WINDOW))
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    starts = np.zeros(len(words) + 1, np.int64)
    again = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    starts[again] += 1
    starts[again + WINDOW] -= 1
    return int((np.cumsum(starts) > 0).sum())


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """The counts named in COUNTS; words are runs without ASCII white space."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    chars = len(text) - (len(data) - sum(map(len, words)))
    return len(words), chars, len(SYMBOLS.findall(data)), len(lines) - len(set(lines)), repeated_words(words)


def feature_columns() -> dict[str, tuple[Column, float]]:
    """The transformed statistics of a text and the resolution of each, below which differences don't count.

    Mean word length is drawn towards five characters in short texts, where it varies by chance.
    """
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "word_length": ((F.col("word_chars") + 500) / (F.col("n_words") + 100), 0.15),
        "symbols": (F.log1p(100 * F.col("n_symbols") / chars), 0.3),
        "repeated_words": (F.col("n_repeat_words") / words, 0.1),
        "repeated_lines": (F.log1p("n_dup_lines"), 0.5),
    }


def count_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source and the counts named in COUNTS) of every row; a null text has no words."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            counts = np.array([text_counts(text) for text in texts(batch, "text")], np.int64).reshape(-1, len(COUNTS))
            keys = [batch.column(name) for name in ("doc_id", "lang", "source")]
            yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, counts.T)], ["doc_id", "lang", "source", *COUNTS])

    schema = "doc_id long, lang string, source string, " + ", ".join(f"{name} long" for name in COUNTS)
    return docs.select("doc_id", "text", "lang", "source").mapInArrow(run, schema)


def chi_square_below(x: float, half: int) -> float:
    """Chance that a chi-square variable with ``2 * half`` degrees of freedom is below ``x``."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(half))


def chi_square_limit(chance: float, half: int) -> float:
    low, high = 0.0, 1_000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_below(middle, half) < chance else (low, middle)
    return high


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance, from the columns ``centre`` and ``inverse`` (row by row)."""
    size = len(names)
    off = [F.col(name) - F.col("centre")[k] for k, name in enumerate(names)]
    return sum(off[i] * off[j] * F.col("inverse")[i * size + j] for i in range(size) for j in range(size))


def minimum_covariance(vectors: DataFrame, names: list[str], floors: list[float], share: float = 0.75, steps: int = 5) -> DataFrame:
    """Minimum covariance determinant estimate per value of the column ``bulk``: (bulk, centre, inverse).

    Starts from medians and quartiles. Each step keeps the ``share`` of the rows
    that lie nearest to the present centre and takes their mean and covariance,
    which never raises the determinant. All rows take part; only sums and
    quantile sketches of the groups are shuffled.
    """
    size = len(names)
    # A covariance over the nearest rows alone is too small by this factor if the bulk is normal.
    widen = share / chi_square_below(chi_square_limit(share, size // 2), size // 2 + 1)

    def invert(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            spread = [np.array(c, float).reshape(size, size) + np.diag(np.square(floors)) for c in rows["spread"]]
            yield pd.DataFrame({"bulk": rows["bulk"], "centre": rows["centre"], "inverse": [np.linalg.inv(c).ravel() for c in spread]})

    def inverted(found: DataFrame, name: str) -> DataFrame:
        return materialize(found.select("bulk", "centre", "spread").mapInPandas(invert, "bulk string, centre array<double>, inverse array<double>"), name)

    quartiles = vectors.groupBy("bulk").agg(*[F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(name) for name in names])
    spread = [F.pow((F.col(a)[2] - F.col(a)[0]) / 1.349, 2) if a == b else F.lit(0.0) for a in names for b in names]
    start = quartiles.select("bulk", F.array(*[F.col(name)[1] for name in names]).alias("centre"), F.array(*spread).alias("spread"))
    estimate = inverted(start, "centres")
    for _ in range(steps):
        measured = vectors.join(bounded_broadcast(estimate), "bulk").select("bulk", *names, _distance(names).alias("distance"))
        # One row a group, written so that it can be broadcast: joined by a shuffle, a large group would meet in one task.
        limits = materialize(measured.groupBy("bulk").agg(F.percentile_approx("distance", share).alias("limit")), "limits")
        near = measured.join(bounded_broadcast(limits), "bulk").where("distance <= limit")
        covariance = F.array(*[widen * F.covar_pop(a, b) for a in names for b in names])
        estimate = inverted(near.groupBy("bulk").agg(F.array(*map(F.avg, names)).alias("centre"), covariance.alias("spread")), "centres")
    return estimate


def blended(sources: DataFrame, weight: float) -> DataFrame:
    """(lang, source, centre, inverse) from the estimates of a source, its language and all texts.

    An estimate from n texts counts n / (n + ``weight``), the wider one the rest, so
    one more text never changes much. ``sources`` has one row a source, with its
    ``rows``, ``lang_rows`` and an array ``estimates`` of (centre, inverse).
    """

    def blend(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for own, language, estimates in zip(rows["rows"], rows["lang_rows"], rows["estimates"]):
                size = len(estimates[0]["centre"])
                every = [(np.array(e["centre"]), np.linalg.inv(np.reshape(e["inverse"], (size, size)))) for e in estimates]
                centre, spread = every[2]
                for count, (mean, covariance) in ((language, every[1]), (own, every[0])):
                    part = count / (count + weight)
                    centre, spread = part * mean + (1 - part) * centre, part * covariance + (1 - part) * spread
                found.append((centre, np.linalg.inv(spread).ravel()))
            yield pd.DataFrame({"lang": rows["lang"], "source": rows["source"], "centre": [c for c, _ in found], "inverse": [i for _, i in found]})

    return sources.mapInPandas(blend, "lang string, source string, centre array<double>, inverse array<double>")


def judge_quality(docs: DataFrame, min_words: int = 20, max_repeated: int = 30, weight: float = 100, chance: float = 0.9999) -> DataFrame:
    """Counts and verdict of every row: doc_id, the counts, base_failed and kept.

    base_failed: fewer than ``min_words`` words, or over ``max_repeated`` percent
    of them repeated. Of the other texts, those are rejected whose distance from
    the bulk of their language and source is beyond what ``chance`` of normal
    texts stay within. The fewer texts a source has, the more its bulk is that of
    its language, and that of all texts for a small language; see :func:`blended`.
    """
    features = feature_columns()
    names = list(features)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    counted = count_texts(docs).withColumn("base_failed", failed)
    counted = counted.withColumns({name: value for name, (value, _) in features.items()})
    counted = materialize(counted.fillna("", ["lang", "source"]), "text-counts")

    passed = counted.where("not base_failed")
    sources = materialize(passed.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("rows")), "source-sizes")
    levels = F.array(F.to_json(F.array("lang", "source")), F.to_json(F.array("lang")), F.lit("[]"))
    # A text counts towards the bulk of its source, of its language and of all texts.
    vectors = passed.select(F.explode(levels).alias("bulk"), *names)
    estimate = minimum_covariance(vectors, names, [floor for _, floor in features.values()])
    ranked = sources.select("lang", "source", "rows", F.posexplode(levels).alias("level", "bulk")).join(bounded_broadcast(estimate), "bulk")
    found = F.transform(F.array_sort(F.collect_list(F.struct("level", "centre", "inverse"))), lambda e: F.struct(e["centre"].alias("centre"), e["inverse"].alias("inverse")))
    ranked = ranked.groupBy("lang", "source").agg(F.first("rows").alias("rows"), found.alias("estimates"))
    languages = sources.groupBy("lang").agg(F.sum("rows").alias("lang_rows"))
    limits = materialize(blended(ranked.join(languages, "lang"), weight), "source-limits")
    far = F.coalesce(_distance(names) > chi_square_limit(chance, len(names) // 2), F.lit(False))
    judged = counted.join(bounded_broadcast(limits), ["lang", "source"], "left").withColumn("kept", ~F.col("base_failed") & ~far)
    return judged.select("doc_id", *COUNTS, "base_failed", "kept")


def drop_poor_texts(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that the quality rules reject; rows without a doc_id stay."""
    rejected = judge_quality(docs).where("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(bounded_broadcast(materialize(rejected, "rejected"), 5_000_000), "doc_id", "left_anti").select(docs.columns)
