"""Prepare a corpus for training: filter, deduplicate and pack the documents table.

Each stage takes (spark, docs, root) and returns a DataFrame, which is written
and read again before the next stage. ``root`` is the folder of the tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sorlens.llm import linededup, packing, quality, simhash, tokens, toxicity
from sorlens.llm.queries import BYTE_BPE, MAX_TOKENS
from sorlens.session import materialize
from sorlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labelled ones, does not reject."""
    return toxicity.drop_toxic(docs, read_table(spark, root, "labels"), read_table(spark, root, "documents"))


def drop_poor(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.drop_poor_texts(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the long lines that many of them share; n_chars follows the text."""
    return linededup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of all remaining documents, packed into token sequences."""
    return packing.pack_documents(docs, tokens.tokenizer_file(BYTE_BPE), end_id=2, capacity=MAX_TOKENS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
