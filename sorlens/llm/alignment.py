"""Compare two tokenizers on a corpus: where their tokens end together, and which ids meet there.

Two tokens that end at the same byte are linked. The shorter one is then a suffix of
the longer, so the two vocabularies alone say which pairs of ids can ever be
linked: a fixed set, however large the corpus. A minimal perfect hash numbers these
pairs, and each task counts links in one dense array over the numbers. The arrays
are summed in a tree. A second pass aligns the documents again and looks the sums up.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sorlens.llm.arrow import pieces, texts
from sorlens.llm.bpecount import PATTERN, byte_symbols
from sorlens.llm.linededup import PerfectHash
from sorlens.llm.tokens import SPACE_RUN
from sorlens.session import materialize

# Both tokenizers begin a token at a single space before a word.
BEFORE_WORD = re.compile(r"(?<=[^ ]) (?=\S)")

COLUMNS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def piece_model(name: str, folder: str | None = None) -> bytes:
    """Content of a sentencepiece model; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def byte_level_entries(tokenizer: str) -> list[bytes | None]:
    """Bytes of each id of a byte-level BPE file; None for ids outside its vocabulary."""
    model = json.loads(tokenizer)["model"]
    merges = [pair if isinstance(pair, str) else " ".join(pair) for pair in model["merges"]]
    made = [model["vocab"][pair.replace(" ", "")] for pair in merges]
    if made != sorted(made):
        raise ValueError("the ids of merged tokens must ascend in the order of the merges")
    byte = {symbol: number for number, symbol in enumerate(byte_symbols())}
    found: list[bytes | None] = [None] * (max(model["vocab"].values()) + 1)
    for entry, number in model["vocab"].items():
        found[number] = bytes(byte[symbol] for symbol in entry)
    return found


def piece_entries(processor) -> list[bytes | None]:
    """Bytes of each id of a sentencepiece model; None for control pieces."""

    def entry(number: int) -> bytes | None:
        if processor.is_control(number) or processor.is_unknown(number):
            return None
        piece = processor.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if processor.is_byte(number) else piece.replace("▁", " ").encode()

    return [entry(number) for number in range(processor.get_piece_size())]


def linkable_pairs(first: list[bytes | None], second: list[bytes | None]) -> np.ndarray:
    """Every pair of ids of which one token ends with the other, as ``first id << 32 | second id``."""
    found = set()
    for longer, shorter, place in ((first, second, lambda x, y: x << 32 | y), (second, first, lambda x, y: y << 32 | x)):
        ids: dict[bytes, list[int]] = {}
        for number, entry in enumerate(shorter):
            if entry is not None:
                ids.setdefault(entry, []).append(number)
        for number, entry in enumerate(longer):
            found.update(place(number, other) for start in range(len(entry or b"")) for other in ids.get(entry[start:], ()))
    return np.array(sorted(found), np.uint64)


class Aligner:
    """Aligns texts word by word and remembers the words.

    ``words`` maps a word to its number of tokens under each tokenizer, its groups
    as text (each with a semicolon behind), and the numbers of its linked pairs as 32-bit integers, all for the
    word with a space in front. A word that the second tokenizer doesn't give back
    byte for byte maps to None.
    """

    def __init__(self, tokenizer: str, model: bytes, limit: int = 600_000):
        import sentencepiece
        import tiktoken

        self.first = byte_level_entries(tokenizer)
        ranks = {entry: number for number, entry in enumerate(self.first) if entry is not None}
        self.bytes_bpe = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.piece_bpe = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.second = piece_entries(self.piece_bpe)
        self.lengths = [np.array([len(entry or b"") for entry in entries]) for entries in (self.first, self.second)]
        keys = linkable_pairs(self.first, self.second)
        self.number = PerfectHash.build(keys)
        self.keys = np.empty_like(keys)
        self.keys[self.number(keys)] = keys
        self.signed = [np.array([f"{n}{sign}" for n in range(len(each)) for sign in signs], object) for each, signs in ((self.first, ",|"), (self.second, ",;"))]
        self.words: dict[str, tuple[int, int, str, bytes] | None] = {}
        self.limit = limit

    def lookup(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Numbers of pairs of ids, each checked against the stored pair."""
        keys = first.astype(np.uint64) << np.uint64(32) | second.astype(np.uint64)
        found = self.number(keys)
        if not np.array_equal(self.keys[found], keys):
            raise ValueError("linked tokens that do not end alike")
        return found

    def learn(self, words: list[str]) -> None:
        """Encode and align new words, all in one row: their borders are ends of both kinds."""
        split = []
        for word, second in zip(words, self.piece_bpe.encode(words, num_threads=1)):
            known = [self.second[number] for number in second]
            if None in known or b"".join(known) != b" " + word.encode():
                self.words[word] = None
            else:
                split.append((word, self.bytes_bpe.encode_ordinary(" " + word), second))
        if not split:
            return
        sizes = [np.cumsum([0, *(len(row[side]) for row in split)]) for side in (1, 2)]
        ids = [np.array([number for row in split for number in row[side]], np.int64) for side in (1, 2)]
        ends = [np.cumsum(lengths[each]) for lengths, each in zip(self.lengths, ids)]
        _, *last = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        pairs = self.lookup(ids[0][last[0]], ids[1][last[1]]).astype("<u4").tobytes()
        # Each id is written with the sign that follows it, and the ids of both kinds are put in order of their groups.
        signed, group = [], []
        for side, each in enumerate(ids):
            closes = np.zeros(len(each), np.int64)
            closes[last[side]] = 1
            signed.append(self.signed[side][2 * each + closes])
            group.append(2 * (np.cumsum(closes) - closes) + side)
        signs = np.concatenate(signed)[np.argsort(np.concatenate(group), kind="stable")].tolist()
        counts = [np.diff(each).tolist() for each in sizes]
        groups = np.searchsorted(last[0], sizes[0]).tolist()
        places = (sizes[0] + sizes[1]).tolist()
        for k, (word, *_) in enumerate(split):
            self.words[word] = (counts[0][k], counts[1][k], "".join(signs[places[k] : places[k + 1]]), pairs[4 * groups[k] : 4 * groups[k + 1]])

    def align(self, found: list[str]) -> Iterator[list[tuple[int, int, str, bytes]]]:
        """The aligned words of each text; none for an empty text or one that is not given back byte for byte."""
        split = [BEFORE_WORD.split(text) if text[:1] == " " or SPACE_RUN.search(text) else text.split(" ") if text else [] for text in found]
        every = {word for words in split for word in words}
        new = [word for word in every if word not in self.words]
        if len(self.words) + len(new) > self.limit:
            self.words.clear()
            new = list(every)
        self.learn(new)
        for words in split:
            entries = list(map(self.words.__getitem__, words))
            yield [] if None in entries else entries


@lru_cache(maxsize=1)
def aligner(tokenizer: str, model: bytes) -> Aligner:
    """The aligner of this Python process, kept from task to task."""
    return Aligner(tokenizer, model)


def pair_numbers(entries: list[tuple[int, int, str, bytes]]) -> np.ndarray:
    return np.frombuffer(b"".join([entry[3] for entry in entries]), "<u4")


def tree_sum(arrays: DataFrame, fan: int = 16) -> np.ndarray:
    """Sum of the integer arrays in ``counts``, one row per ``part``, at most ``fan`` of them in a group at a time."""

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(len(rows["counts"].iloc[0]) // 8, np.int64)
        for counts in rows["counts"]:
            total += np.frombuffer(counts, np.int64)
        return pd.DataFrame({"part": [rows["branch"].iloc[0]], "counts": [total.tobytes()]})

    branches = (arrays.agg(F.max("part")).first()[0] or 0) + 1
    while branches > 1:
        branches = -(-branches // fan)
        branch = F.pmod("part", F.lit(branches)).alias("branch")
        arrays = arrays.select(branch, "counts").groupBy("branch").applyInPandas(add, "part long, counts binary")
    rows = arrays.collect()
    return np.frombuffer(rows[0]["counts"], np.int64) if rows else np.zeros(0, np.int64)


def count_links(docs: DataFrame, tokenizer: str, model: bytes) -> np.ndarray:
    """How many links of all texts hold each linkable pair, by the pair's number."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(tokenizer, model)
        total = np.zeros(len(align.keys), np.int64)
        for batch in pieces(batches):
            for entries in align.align(texts(batch, "text")):
                np.add.at(total, pair_numbers(entries), 1)
        part = pa.array([TaskContext.get().partitionId()], pa.int64())
        yield pa.RecordBatch.from_arrays([part, pa.array([total.tobytes()], pa.binary())], ["part", "counts"])

    # Written before it is summed, so that no lost executor makes texts be encoded again.
    return tree_sum(materialize(docs.select("text").mapInArrow(count, "part long, counts binary"), "link-counts"))


def best_of_second(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Whether each pair's count is the highest among the pairs of its second id."""
    second = (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    highest = np.zeros(second.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, second, counts)
    return counts == highest[second]


def align_tokenizers(docs: DataFrame, tokenizer: str, model: bytes) -> DataFrame:
    """Align a byte-level BPE file (a) with a sentencepiece model (b) on every row's text.

    Both encode the text with a space in front; strings of special tokens count as
    plain text. Bytes at which tokens of both end cut the tokens into groups, and the
    two tokens that end there are linked. A pair's count is the number of links
    that hold it in all texts.

    Returns doc_id, n_a, n_b (tokens), n_groups, n_links, n_best (links whose pair
    is the most frequent one of its b id, ties included), count_sum (of the counts
    of all links) and groups_sha256, a digest of the groups written as
    ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and texts that tokenizer b does not
    give back byte for byte, have no tokens: zeros and an empty digest. Repeated
    rows count every time, and an empty table gives no rows.
    """
    counts = docs.sparkSession.sparkContext.broadcast(count_links(docs, tokenizer, model))

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(tokenizer, model)
        best = best_of_second(align.keys, counts.value)
        for batch in pieces(batches):
            rows = []
            for entries in align.align(texts(batch, "text")):
                pairs = pair_numbers(entries)
                groups = "".join([entry[2] for entry in entries])[:-1]
                rows.append((
                    sum([entry[0] for entry in entries]), sum([entry[1] for entry in entries]), len(pairs), len(pairs),
                    int(best[pairs].sum()), int(counts.value[pairs].sum()), sha256(groups.encode()).hexdigest() if entries else "",
                ))
            columns = [pa.array(column, pa.string() if k == 6 else pa.int64()) for k, column in enumerate(zip(*rows))]
            names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    return docs.select("doc_id", "text").mapInArrow(measure, COLUMNS)
