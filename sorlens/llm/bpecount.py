"""Token counts by byte-pair merging over a heap and a linked list.

A word starts as a linked list of single symbols. The adjacent pair of lowest
rank is merged again and again until no pair has a rank. The number of tokens is
the number of initial symbols less the number of merges, so no ids are needed.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from sorlens.llm.arrow import pieces, texts
from sorlens.llm.tokens import Remembered, split_before_words

# How byte-level BPE cuts a text before merging: contractions, letters, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level BPE files.

    Printable Latin-1 bytes stand for themselves; the others take the characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte) if byte in printable else chr(next(others)) for byte in range(256)]


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Number of symbols left when every ranked pair is merged, lowest rank and leftmost first."""
    size = len(symbols)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    heap = [(rank, at, symbols[at], symbols[at + 1]) for at in range(size - 1) if (rank := ranks.get((symbols[at], symbols[at + 1]))) is not None]
    heapify(heap)
    merges = 0
    while heap:
        _, at, left, right = heappop(heap)
        beside = after[at]
        if symbols[at] != left or beside >= size or symbols[beside] != right:
            continue  # one of the two has been merged meanwhile
        merges += 1
        symbols[at], symbols[beside] = left + right, ""
        after[at] = behind = after[beside]
        if behind < size:
            before[behind] = at
            if (rank := ranks.get((symbols[at], symbols[behind]))) is not None:
                heappush(heap, (rank, at, symbols[at], symbols[behind]))
        if (front := before[at]) >= 0 and (rank := ranks.get((symbols[front], symbols[at]))) is not None:
            heappush(heap, (rank, front, symbols[front], symbols[at]))
    return size - merges


class WordCounter(Remembered):
    """Number of tokens of each word with a space in front."""

    def __init__(self, tokenizer: str, limit: int = 1_000_000):
        super().__init__(limit)
        file = json.loads(tokenizer)
        pairs = (tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in file["model"]["merges"])
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.symbols = byte_symbols()
        self.pattern = regex.compile(PATTERN)
        whole = sorted((t["content"] for t in file["added_tokens"]), key=len, reverse=True)
        self.whole = re.compile("|".join(map(re.escape, whole))) if whole else None

    def count(self, text: str) -> int:
        """Tokens of ``text``; the file's added tokens count as one each wherever they stand."""
        if self.whole and (found := self.whole.findall(text)):
            return len(found) + sum(map(self.count, self.whole.split(text)))
        return sum(merged_length([self.symbols[b] for b in part.encode()], self.ranks) for part in self.pattern.findall(text))

    def compute(self, word: str) -> int:
        return self.count(" " + word)

    def total(self, text: str) -> int:
        first, *rest = split_before_words(text)
        return self.count(first) + sum(map(self.__getitem__, rest))


_counters: dict[int, WordCounter] = {}


def word_counter(tokenizer: str) -> WordCounter:
    """The counter of this Python worker, kept from task to task."""
    key = zlib.crc32(tokenizer.encode())
    if key not in _counters:
        _counters[key] = WordCounter(tokenizer)
    return _counters[key]


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row, for a byte-level BPE file's text; null counts as empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = word_counter(tokenizer)
        for batch in pieces(batches):
            found = texts(batch, "text")
            arrays = [pa.array([len(t.encode()) for t in found], pa.int64()), pa.array(list(map(counter.total, found)), pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], ["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
