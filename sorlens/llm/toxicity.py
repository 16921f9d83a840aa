"""Toxicity scores by a support vector machine over a gapped string kernel.

The kernel compares two words by the three-character subsequences that they
share, weighted down for each character skipped, so an insult is still matched
when characters are inserted, dropped or appended. Nyström landmarks turn the
kernel into a finite feature map. A linear model over that map is again a sum over
subsequences, so the fitted model folds into one table of subsequence weights,
and scoring reads each text once, whatever the number of landmarks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sorlens.llm.arrow import pieces, texts
from sorlens.operators.lookup import bounded_broadcast

CODES = 64
SPAN = 5  # characters that a subsequence may stretch over, its first one not counted
DECAY = 0.6  # weight of a subsequence for each character skipped
TABLE = CODES**3


@cache
def character_codes() -> np.ndarray:
    """Code of each character up to U+FFFF: 0 for white space, one for each letter a-z, the rest by remainder."""
    codes = np.empty(1 << 16, np.int32)
    for point in range(1 << 16):
        low = chr(point).lower()[:1]
        codes[point] = 0 if chr(point).isspace() else ord(low) - 96 if "a" <= low <= "z" else 27 + ord(low) % 37
    return codes


def encode(found: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all texts in a row, each begun by white space, and where each text begins."""
    points = np.frombuffer(" ".join(["", *found, ""]).encode("utf-32-le", "replace"), "<u4")
    starts = np.cumsum([0, *(len(text) + 1 for text in found)])[:-1]
    return character_codes()[np.minimum(points, (1 << 16) - 1)], starts


def subsequences(codes: np.ndarray) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
    """(weight, index into a table of subsequences, whether it lies in one word) for each pattern of gaps.

    Entry i of both arrays belongs to the subsequence that begins at character i;
    the white space before a word counts as its first character.
    """
    size = len(codes)
    spaces = np.flatnonzero(codes == 0)
    until = np.append(spaces, size)[np.searchsorted(spaces, np.arange(size), "right")] - np.arange(size)
    for last in range(2, min(SPAN, size - 1) + 1):
        inside = until[: size - last] > last
        outer = codes[: size - last] * (CODES * CODES) + codes[last:]
        for middle in range(1, last):
            yield DECAY ** (last - 2), outer + codes[middle : size - last + middle] * CODES, inside


def word_scores(codes: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins (its white space) and the sum of ``table`` over its subsequences."""
    total = np.zeros(len(codes), np.float32)
    for weight, index, inside in subsequences(codes):
        total[: len(index)] += np.float32(weight) * np.where(inside, table[index], np.float32(0))
    starts = np.flatnonzero(codes == 0)
    return starts, np.add.reduceat(total, starts)


def top_two(found: list[str], table: np.ndarray) -> np.ndarray:
    """The highest and the second highest word score of each text; the score of no word is 0."""
    codes, begins = encode(found)
    starts, scores = word_scores(codes, table)
    first = np.searchsorted(starts, begins)
    highest = np.maximum.reduceat(scores, first)
    owner = np.repeat(np.arange(len(found)), np.diff([*first, len(scores)]))
    tops, at = np.unique(np.where(scores == highest[owner], owner, -1), return_index=True)
    scores[at[tops >= 0]] = -np.inf
    return np.stack([highest, np.maximum(np.maximum.reduceat(scores, first), -1e3)], axis=1)


def blocks(found: list[str], size: int) -> list[list[str]]:
    """Consecutive parts of at most ``size`` entries, to bound the arrays made from them."""
    return [found[k : k + size] for k in range(0, len(found), size)]


def support_vectors(features: np.ndarray, signs: np.ndarray, ridge: float = 1e-2, weights: np.ndarray | None = None) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps; the last weight is the bias."""
    rows = np.hstack([features, np.ones((len(features), 1))])
    weights = np.ones(len(rows)) if weights is None else weights
    found = np.zeros(rows.shape[1])
    for _ in range(30):
        active = signs * (rows @ found) < 1
        scaled = rows[active] * weights[active, None]
        following = np.linalg.solve(scaled.T @ rows[active] + ridge * np.eye(rows.shape[1]), scaled.T @ signs[active])
        if np.allclose(following, found, atol=1e-8):
            break
        found = following
    return found


@dataclass
class ToxicityModel:
    """Subsequence weights, a bias for words, and the logistic weights of a text's two highest words."""

    table: np.ndarray
    logistic: np.ndarray

    def scores(self, found: list[str]) -> np.ndarray:
        """Score of each text from 0 to 1."""
        if not found:
            return np.zeros(0)
        top = np.clip(top_two(found, self.table), -20, 20)
        return 1 / (1 + np.exp(-np.clip(top @ self.logistic[:2] + self.logistic[2], -30, 30)))


def landmark_vector(word: str) -> tuple[np.ndarray, np.ndarray, float]:
    """The subsequences of one word as table indexes, their weights scaled to length 1, and the length."""
    patterns = [(weight, index[inside]) for weight, index, inside in subsequences(encode([word])[0])]
    every = np.concatenate([index for _, index in patterns])
    index, place = np.unique(every, return_inverse=True)
    weights = np.bincount(place, np.repeat([weight for weight, _ in patterns], [len(found) for _, found in patterns]), len(index))
    length = max(float(np.linalg.norm(weights)), 1e-6)
    return index, (weights / length).astype(np.float32), length


def fit_words(toxic: list[str], times: list[int], clean: list[str], landmarks: int) -> np.ndarray:
    """Table of subsequence weights that tells the words ``toxic`` from ``clean``.

    ``times`` says how many texts each toxic word was telling for, and weighs it. A
    landmark has some dozens of subsequences, so its vector is kept as pairs and
    filled into one dense array when its turn comes.
    """
    half = landmarks // 2
    chosen = list(dict.fromkeys([*toxic[:half], *clean[:half]]))
    vectors = [landmark_vector(word) for word in chosen]
    words = [*chosen, *toxic, *clean]
    codes, _ = encode(words)
    dense = np.zeros(TABLE, np.float32)  # one landmark's vector at a time
    columns = []
    for index, weight, _ in vectors:
        dense[index] = weight
        columns.append(word_scores(codes, dense)[1][: len(words)])
        dense[index] = 0
    kernel = np.stack(columns, axis=1)
    norms = np.array([length for *_, length in vectors])
    values, base = np.linalg.eigh((kernel[: len(chosen)] / norms[:, None]).astype(float))
    root = base / np.sqrt(np.maximum(values, 1e-3))  # Nyström map: kernel with the landmarks times this
    kernel = kernel[len(chosen) :]
    signs = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    balance = np.concatenate([np.square(times) * (len(clean) / np.square(times).sum()), np.ones(len(clean))])
    found = support_vectors(kernel @ root, signs, weights=balance)
    for (index, weight, _), share in zip(vectors, root @ found[:-1]):
        dense[index] += np.float32(share) * weight
    return dense


def fit(rows: list[tuple[str, int]], landmarks: int = 192, rounds: int = 3, words: int = 6_000) -> ToxicityModel:
    """Fit the model to labelled texts.

    A toxic text does not say which of its sentences are toxic, so each round
    labels them: a toxic text's sentence counts as toxic by its most telling word.
    These are the words that toxic texts have and clean ones lack. Later rounds
    add, as examples of clean words, those that the model mistakes most. With one kind of label only, every
    text gets that label's score.
    """
    toxic, clean = ([text for text, label in rows if bool(label) == kind] for kind in (True, False))
    if not toxic or not clean:
        return ToxicityModel(np.zeros(TABLE, np.float32), np.array([0.0, 0.0, 3.0 if toxic else -3.0]))
    split = [[list(dict.fromkeys(text.lower().split())) for text in kind] for kind in (toxic, clean)]
    counts = [Counter(word for text in kind for word in text) for kind in split]
    odds = {word: np.log((n + 0.1) / len(toxic)) - np.log((counts[1][word] + 0.1) / len(clean)) for word, n in counts[0].items()}
    rank = {word: value * np.log1p(counts[0][word]) for word, value in odds.items()}
    common = [word for word, _ in counts[1].most_common(words)]
    mistaken: list[str] = []
    for _ in range(rounds):
        telling = Counter(word for text in split[0] for word in sorted(text, key=rank.__getitem__, reverse=True)[:2] if odds[word] > 0)
        found = [word for word, _ in telling.most_common(words)]
        if not found:
            return ToxicityModel(np.zeros(TABLE, np.float32), np.array([0.0, 0.0, np.log(len(toxic) / len(clean))]))
        table = fit_words(found, [telling[word] for word in found], [*common, *mistaken], landmarks)
        every = list(counts[1])
        scores = np.concatenate([word_scores(encode(part)[0], table)[1][: len(part)] for part in blocks(every, 20_000)])
        mistaken = [every[k] for k in np.argsort(-scores)[:words]]
    top = np.clip(np.vstack([top_two(part, table) for kind in (toxic, clean) for part in blocks(kind, 50)]), -20, 20)
    signs = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    found = support_vectors(top, signs, ridge=1.0)
    return ToxicityModel(table, 3 * found)


def learn(docs: DataFrame, labels: DataFrame, per_label: int = 1_500) -> ToxicityModel:
    """Fit to at most ``per_label`` documents of each label (``toxic`` 0 or 1), chosen by a hash of their doc_id.

    One document in five, by a checksum of its doc_id, is never learned from.
    """
    usable = labels.where("toxic in (0, 1) and doc_id is not null").where(~held_out()).select("doc_id", "toxic")
    chosen = [usable.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for kind in (0, 1)]
    sample = bounded_broadcast(chosen[0].union(chosen[1]), 2 * per_label)
    found = docs.select("doc_id", "text").join(sample, "doc_id").orderBy("doc_id", "text").limit(2 * per_label).collect()
    return fit([(row["text"] or "", row["toxic"]) for row in found])


def held_out():
    """Whether a document is kept from learning: its doc_id's checksum leaves no remainder by five."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row; a null text counts as empty."""
    model = docs.sparkSession.sparkContext.broadcast(learn(docs, labels))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.value.scores(texts(batch, "text")))], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``docs`` without the rows whose text scores 0.5 or more.

    ``labelled`` holds the texts to learn from, by default ``docs``.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn(docs if labelled is None else labelled, labels))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            yield batch.filter(pa.array(model.value.scores(texts(batch, "text")) < 0.5))

    return docs.mapInArrow(run, docs.schema)
