"""Token ids: encoding with a byte-level BPE file, and a binary table of ids.

The table is stored as ORC. Its integer run-length encoding keeps ids in about
two bytes each, its row indexes and Bloom filters on the document id let a reader
skip stripes, and stripes are read in parallel.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sorlens.llm.arrow import pieces, texts
from sorlens.session import materialize, new_run_dir

# A space before a word starts a new token in byte-level BPE, so texts can be cut there.
BEFORE_WORD = re.compile(r" (?=\S)")
SPACE_RUN = re.compile(r" (?:\s|\Z)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file; ``folder`` defaults to the environment's TOKENIZER_DIR.

    The driver reads the file once and sends its text along with the tasks.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def split_before_words(text: str) -> list[str]:
    """``text`` cut at every space that a non-space character follows, without those spaces.

    Byte-level BPE never joins characters across such a cut: the first part and
    then each further part with its space back in front can be encoded alone.
    """
    return BEFORE_WORD.split(text) if SPACE_RUN.search(text) else text.split(" ")


class Remembered(dict):
    """Values computed for words as they are looked up, of which the recently used ones are kept.

    When ``limit`` words are held, they are set aside and a new collection is
    begun; words that come up again move over from there. Memory stays bounded,
    and frequent words are never computed twice.
    """

    def __init__(self, limit: int):
        self.limit = limit
        self.aside: dict = {}

    def compute(self, word: str):
        raise NotImplementedError

    def __missing__(self, word: str):
        found = self.aside.get(word)
        if found is None:
            found = self.compute(word)
        if len(self) >= self.limit:
            self.aside = dict(self)
            self.clear()
        self[word] = found
        return found


class WordEncoder(Remembered):
    """Encodes texts with the tokenizers library, remembering the ids of repeated words.

    Maps a word to the ids of the word with a space in front, as little-endian
    32-bit integers. New words are encoded many at a time in one string; the bytes
    that each token stands for tell where words end.
    """

    def __init__(self, tokenizer: str, limit: int = 500_000):
        from tokenizers import Tokenizer

        super().__init__(limit)
        self.tokenizer = Tokenizer.from_str(tokenizer)
        sizes = {number: len(entry) for entry, number in self.tokenizer.get_vocab(with_added_tokens=False).items()}
        sizes |= {number: len(token.content.encode()) for number, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.sizes = np.zeros(max(sizes) + 1, np.int64)
        self.sizes[list(sizes)] = list(sizes.values())

    def ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()  # finds no offsets

    def compute(self, word: str) -> bytes:
        return self.ids(" " + word)

    def learn(self, words: list[str]) -> None:
        """Encode new words together. Words whose ends don't fall between tokens are left to be encoded alone."""
        ids = self.ids("".join([" " + word for word in words]))
        ends = np.cumsum(self.sizes[np.frombuffer(ids, "<u4")])
        wanted = np.cumsum([1 + len(word.encode()) for word in words])
        until = np.searchsorted(ends, wanted)
        if len(ends) and until[-1] == len(ends) - 1 and np.array_equal(ends[until], wanted):
            places = [0, *(4 * (until + 1)).tolist()]
            self.update((word, ids[places[k] : places[k + 1]]) for k, word in enumerate(words))

    def encode_all(self, found: list[str], at_once: int = 2_000) -> list[bytes]:
        """Ids of each text."""
        split = [split_before_words(text) for text in found]
        new = [word for word in {word for _, *rest in split for word in rest} if word not in self and word not in self.aside]
        if len(self) + len(new) > self.limit:
            self.aside = dict(self)
            self.clear()
        for start in range(0, len(new), at_once):
            self.learn(new[start : start + at_once])
        return [self.ids(first) + b"".join(map(self.__getitem__, rest)) for first, *rest in split]


_encoders: dict[int, WordEncoder] = {}


def word_encoder(tokenizer: str) -> WordEncoder:
    """The encoder of this Python worker, kept from task to task."""
    key = zlib.crc32(tokenizer.encode())
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer)
    return _encoders[key]


def write_token_table(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text, append ``end_id`` and write (doc_id, ids, place in its file) as ORC in ascending doc_id order.

    A null text counts as empty; rows without a doc_id come first. File names
    follow the order of the ids, so the files in name order hold the whole sequence.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, place = word_encoder(tokenizer), 0
        for batch in pieces(batches):
            rows = [ids + end for ids in encoder.encode_all(texts(batch, "text"))]
            places = pa.array(np.arange(place, place + len(rows)))
            place += len(rows)
            offsets = np.cumsum([0, *(len(row) // 4 for row in rows)], dtype=np.int32)
            ids = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(rows))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), ids), places], ["doc_id", "ids", "place"])

    (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, "doc_id long, ids array<int>, place long")
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.row.index.stride", 5_000)
        .option("orc.stripe.size", 64 << 20)
        .option("compression", "lz4")  # the run-length encoding has already packed the ids
        .orc(path)
    )


def read_token_table(spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """Read a token table; with ``doc_ids``, indexes and Bloom filters skip the stripes without them."""
    table = spark.read.schema("doc_id long, ids array<int>, place long").orc(path)
    return table if doc_ids is None else table.where(F.col("doc_id").isin(list(doc_ids)))


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the whole sequence of ids, read from the table's files.

    Columns: doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (of the ids as little-endian 32-bit integers). An empty table gives no rows.
    """

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            offsets = ids.offsets.to_numpy()
            data = memoryview(ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)).cast("B")
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(offsets[:-1], offsets[1:])]
            arrays = [batch.column("file"), batch.column("doc_id"), batch.column("place"), pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, ["file", "doc_id", "place", "n_tokens", "ids_crc32"])

    rows = read_token_table(spark, path).select(F.col("_metadata.file_name").alias("file"), "doc_id", "place", "ids")
    rows = materialize(rows.mapInArrow(measure, "file string, doc_id long, place long, n_tokens long, ids_crc32 long"), "token-positions")
    # One row a file: the window over them stays small however many documents there are.
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("in_file"))
    files = files.select("file", (F.sum("in_file").over(Window.orderBy("file")) - F.col("in_file")).alias("before_file"))
    in_file = Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumn("through", F.sum("n_tokens").over(in_file))
        .join(files, "file")
        .select("doc_id", (F.col("before_file") + F.col("through") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")
    )


def token_table_positions(docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Write the token table of ``docs`` into the shared work folder and locate its documents."""
    path = new_run_dir(docs.sparkSession, "token-ids")
    write_token_table(docs, path, tokenizer, end_id)
    return token_positions(docs.sparkSession, path)
