"""Pack documents into token sequences of a fixed length by best fit and local search.

Documents are encoded once; from then on only piece lengths move. Pieces are
dealt by hash into blocks of bounded size, and each block is packed by one task.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sorlens.llm.arrow import pieces, texts
from sorlens.llm.tokens import word_encoder
from sorlens.session import materialize

PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Encode each text with ``end_id`` behind it, and cut only those longer than ``capacity``.

    The first piece takes what is over, all others are full. A null text counts as empty.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in pieces(batches):
            rows = []
            for doc_id, encoded in zip(batch.column("doc_id").to_pylist(), encoder.encode_all(texts(batch, "text"))):
                ids = memoryview(encoded + end)
                total = len(ids) // 4
                starts = [0, *range((total - 1) % capacity + 1, total, capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], total])):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            arrays = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_COLUMNS)


class Bins:
    """Bins of one capacity, indexed by free room and by the lengths they hold.

    ``held[room]`` is a bit set of the lengths found in bins with that much room,
    and ``where[room, length]`` names those bins, so a fitting exchange is found
    by bit operations over the distinct rooms rather than by a scan of the bins.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.items: list[list[int]] = []  # piece numbers
        self.room: list[int] = []
        self.lengths: list[int] = []
        self.held: dict[int, int] = {}
        self.where: dict[tuple[int, int], set[int]] = defaultdict(set)

    def best_fit(self, lengths: list[int]) -> None:
        """Longest piece first, each into the fullest bin that has room for it."""
        self.lengths = lengths
        by_room: dict[int, list[int]] = defaultdict(list)
        rooms = 0
        for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
            length = lengths[item]
            fitting = rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                number = by_room[room].pop()
                if not by_room[room]:
                    rooms ^= 1 << room
                self.items[number].append(item)
            else:
                room, number = self.capacity, len(self.items)
                self.items.append([item])
                self.room.append(0)
            self.room[number] = left = room - length
            by_room[left].append(number)
            rooms |= 1 << left

    def _list(self, number: int) -> None:
        room = self.room[number]
        if room and self.items[number]:
            for length in {0, *(self.lengths[i] for i in self.items[number])}:  # 0: take nothing back
                self.where[room, length].add(number)
                self.held[room] = self.held.get(room, 0) | 1 << length

    def _unlist(self, number: int) -> None:
        room = self.room[number]
        if room and self.items[number]:
            for length in {0, *(self.lengths[i] for i in self.items[number])}:
                bins = self.where[room, length]
                bins.discard(number)
                if not bins:
                    self.held[room] &= ~(1 << length)
                    if not self.held[room]:
                        del self.held[room]

    def _exchange(self, giver: int) -> bool:
        """The exchange that moves most from ``giver`` into a bin at least as full, if there is one.

        One or two pieces go; nothing or one shorter piece comes back. The sum of
        squared fills rises with every exchange, so the search ends.
        """
        best = (0, 0, 0, ())
        mine = self.items[giver]
        offers = {self.lengths[i]: (i,) for i in mine} | {self.lengths[i] + self.lengths[j]: (i, j) for i, j in combinations(mine, 2)}
        for room, held in self.held.items():
            if room > self.room[giver] or room <= best[0]:
                continue
            for size, offer in offers.items():
                low = max(0, size - room)
                back = held >> low
                if back:
                    length = low + (back & -back).bit_length() - 1
                    if size - length > best[0]:
                        best = (size - length, room, length, offer)
        moved, room, length, offer = best
        if not moved:
            return False
        taker = next(iter(self.where[room, length]))
        self._unlist(taker)
        back = next((i for i in self.items[taker] if self.lengths[i] == length), None) if length else None
        self.items[giver] = [i for i in mine if i not in offer]
        self.items[taker] = [i for i in self.items[taker] if i != back] + list(offer)
        if back is not None:
            self.items[giver].append(back)
        self.room[giver] += moved
        self.room[taker] -= moved
        self._list(taker)
        return True

    def search(self) -> None:
        """Empty underfull bins, emptiest first, by moves and by one-for-one and two-for-one exchanges."""
        underfull = [number for number, room in enumerate(self.room) if room]
        for number in underfull:
            self._list(number)
        for giver in sorted(underfull, key=self.room.__getitem__, reverse=True):
            self._unlist(giver)
            while self.items[giver] and self._exchange(giver):
                pass
            self._list(giver)


def pack_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack pieces of the given lengths; returns the piece numbers of each bin."""
    bins = Bins(capacity)
    bins.best_fit(lengths)
    bins.search()
    return [items for items in bins.items if items]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024, block_pieces: int = 50_000) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and
    offset, the place in the sequence. Blocks hold about ``block_pieces`` pieces
    each, whatever the number of documents; a sequence never spans blocks. An
    empty table gives no rows, and repeated rows are packed as often as they occur.
    """
    table = materialize(token_pieces(docs, tokenizer, end_id, capacity), "token-pieces")
    blocks = max(1, -(-table.count() // block_pieces))

    def pack(block: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        lengths = rows["length"].tolist()
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for number, items in enumerate(pack_lengths(lengths, capacity)):
            at = 0
            for item in items:
                sequence[item], offset[item] = number, at
                at += lengths[item]
        return rows.drop(columns="block").assign(sequence_id=sequence + (int(block[0]) << 32), offset=offset)

    dealt = table.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(blocks)))
    return dealt.groupBy("block").applyInPandas(pack, PIECE_COLUMNS + ", sequence_id long, offset long")
