"""Training-data jobs over the tables of a data folder: documents and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sorlens.llm import alignment, bpecount, bpesql, filteraudit, imatch, linededup, packing, personal, quality, simhash, tokens, toxicity
from sorlens.sources.tables import read_table

BYTE_BPE = "byte_bpe_50k.json"
BYTE_BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_BPE = "piece_bpe_32k.model"
MAX_TOKENS = 1024


def token_table(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as a binary table of token ids and locate each one in it."""
    return tokens.token_table_positions(read_table(spark, root, "documents"), tokens.tokenizer_file(BYTE_BPE))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity, having learned from the labelled ones."""
    return toxicity.score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokens.tokenizer_file(BYTE_BPE), end_id=2, capacity=MAX_TOKENS)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text counts and the quality rules' verdict on every document."""
    return quality.judge_quality(read_table(spark, root, "documents"))


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Lines before and after removing those that many documents repeat, with a digest of the text that stays."""
    docs = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("n_lines", F.length("text") - F.length(F.replace("text", F.lit("\n"))) + F.lit(1).cast("long"))
    kept = linededup.drop_repeated_lines(docs, dropped="n_dropped")
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one sequence."""
    counted = bpecount.count_tokens(read_table(spark, root, "documents"), tokens.tokenizer_file(BYTE_BPE))
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, root, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """I-Match fingerprints of every document, compared with those of an edited form and of the next document."""
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return imatch.compare_fingerprints(read_table(spark, root, "documents"), blocks)


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with a multilingual rank file, decode it again, and give digests of both."""
    ranks = tokens.tokenizer_file(BYTE_BPE_RANKS)
    found = bpesql.encode(read_table(spark, root, "documents"), ranks).withColumn("decoded", bpesql.decode(F.col("ids"), ranks))
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Where the tokens of two tokenizers end together in every document, and how common the linked pairs are."""
    return alignment.align_tokenizers(read_table(spark, root, "documents"), tokens.tokenizer_file(BYTE_BPE), alignment.piece_model(PIECE_BPE))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove in every order of applying them, for each language."""
    return filteraudit.audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Places of personal data in every document: counts and a digest of those found by fixed rules, and all of them as text."""
    found = personal.find_personal_data(read_table(spark, root, "documents"))
    counts = [personal.count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal.written(F.col("base")), 256).alias("base_sha256"), personal.written(F.col("spans")).alias("spans"))
