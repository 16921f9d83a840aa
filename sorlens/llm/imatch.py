"""I-Match document fingerprints.

A lexicon keeps the terms whose inverse document frequency lies within a band:
neither so common that all texts share them nor found in one text alone. Copies of
a text count as one there, or the words of a much-copied text would seem common. A
fingerprint is a list of hashes, each of the text's terms within another
randomised subset, so texts that share most terms share some hashes. Terms of the
lexicon are preferred, and the others stand in where a text has few of them.

Terms are words hashed into a fixed number of classes. The lexicon is thus a bit
set of bounded size, however many words the documents have.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sorlens.llm.bpesql import using
from sorlens.session import materialize

CLASSES = 1 << 18
SUBSETS = 32
# Halvings by which a term of the lexicon outlasts others: it counts eight times as much.
PREFERENCE = 3
# Factor and offset of the orders in which terms are drawn to recognise copies.
ORDERS = [(0x9E3779B1, 77_731), (0x85EBCA6B, 201_329), (0xC2B2AE35, 5_197), (0x27D4EB2F, 130_411), (0x165667B1, 249_989), (0xD3A2646D, 33_617), (0xFD7046C5, 98_321), (0xB55A4F09, 166_021)]
DRAWN = 4


def terms(text: Column) -> Column:
    """Distinct term classes of a text's words; letters count as lower case."""
    words = F.array_remove(F.array_distinct(F.split(F.lower(text), r"[ \t-\r]+")), "")
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(word).bitwiseAND(F.lit(CLASSES - 1))))


def copy_keys(every: Column) -> Column:
    """Hashes of a few terms drawn in several orders: near copies share most of these keys, other texts hardly any."""

    def key(factor: int, offset: int) -> Column:
        order = F.transform(every, lambda term: (term * F.lit(factor) + F.lit(offset)).bitwiseAND(F.lit(CLASSES - 1)))
        return F.xxhash64(F.slice(F.sort_array(order), 1, DRAWN), F.lit(offset))

    return F.array(*[key(*order) for order in ORDERS])


def lexicon(docs: DataFrame, least_docs: int = 2, most_share: float = 0.02) -> Column:
    """Bit set of the terms found in at least ``least_docs`` documents and at most ``most_share`` of them.

    For the upper limit, a group of near copies counts as one document if it is
    large enough to matter, which is a quarter of that share.
    """
    large = max(1, int(most_share / 4 * docs.count()))
    keys = docs.select(F.explode(using(terms(F.col("text")), copy_keys)).alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("docs"))
    copied = [row["key"] for row in keys.where(F.col("docs") > large).select("key").collect()]  # at most 4 / most_share for each order

    def marked(every: Column) -> Column:
        group = F.get(F.filter(copy_keys(every), lambda key: key.isin(copied)), 0) if copied else F.lit(None).cast("long")
        return F.struct(group.alias("group"), F.concat(F.array(F.lit(-1).cast("long")), every).alias("terms"))  # -1 stands for the document itself

    found = docs.select(using(terms(F.col("text")), marked).alias("doc")).select("doc.group", F.explode("doc.terms").alias("term"))
    found = found.groupBy("term", "group").agg(F.count(F.lit(1)).alias("docs"))
    apart = F.sum(F.when(F.col("group").isNull(), F.col("docs")).otherwise(1))
    found = materialize(found.groupBy("term").agg(F.sum("docs").alias("docs"), apart.alias("apart")), "document-frequencies")
    total = found.where("term = -1").first()
    most = max(least_docs, int(most_share * total["apart"])) if total else least_docs
    bits = [0] * (CLASSES // 32)
    for row in found.where((F.col("term") >= 0) & (F.col("docs") >= least_docs) & (F.col("apart") <= most)).select("term").collect():
        bits[row["term"] // 32] |= 1 << row["term"] % 32
    return F.from_json(F.lit(json.dumps(bits)), "array<bigint>")


def fingerprint(text: Column, kept: Column) -> Column:
    """Array of SUBSETS hashes of a text, null where it has no term of the subset.

    All terms are dealt at random into SUBSETS parts, and each part is halved at
    random again and again for as long as it holds a term of the text. The sorted
    distinct terms of the text that are left in a part give its hash. Terms outside
    the lexicon drop out PREFERENCE halvings earlier. They thus decide little in
    most texts, and a text with few terms of the lexicon still resembles its edited form.
    """

    def in_lexicon(term: Column) -> Column:
        return F.getbit(F.get(kept, F.shiftright(term, 5).cast("int")), term.bitwiseAND(F.lit(31)).cast("int")) == 1

    def placed(term: Column) -> Column:
        # The part, then how many halvings the term stays for: the leading zeros of a random number.
        number = F.xxhash64(term, F.lit("subset"))
        left = F.log2(F.shiftrightunsigned(number, 16) + 1).cast("long")
        left = left + F.when(in_lexicon(term), 0).otherwise(PREFERENCE)
        return F.struct((number.bitwiseAND(F.lit(SUBSETS - 1)) * 64 + left).alias("place"), term.alias("term"))

    def hashes(terms: Column) -> Column:
        last = F.sort_array(F.array_distinct(terms["place"]))
        last = using(last, lambda p: F.filter(p, lambda x, i: (i == 0) | (F.shiftright(x, 6) != F.shiftright(F.get(p, i - 1), 6))))
        within = using(last, lambda p: F.sort_array(F.filter(terms, lambda t: F.array_contains(p, t["place"]))))

        def digest(chosen: Column) -> Column:
            return F.when(F.size(chosen) > 0, F.xxhash64(chosen))

        parts = F.sequence(F.lit(0), F.lit(SUBSETS - 1))
        return using(within, lambda w: F.transform(parts, lambda k: using(F.filter(w, lambda t: F.shiftright(t["place"], 6) == k), digest)))

    return using(using(terms(text), lambda every: F.transform(every, placed)), hashes)


def likeness(one: Column, other: Column) -> Column:
    """Share of equal hashes among the subsets that either text has terms of, from 0 to 1; 1 if there are none."""
    pairs = F.filter(F.arrays_zip(one.alias("a"), other.alias("b")), lambda p: p["a"].isNotNull() | p["b"].isNotNull())
    return using(pairs, lambda p: F.when(F.size(p) == 0, 1.0).otherwise(F.size(F.filter(p, lambda x: x["a"] == x["b"])) / F.size(p)))


def as_text(found: Column) -> Column:
    """A fingerprint as one string: hexadecimal hashes, and a dash for a subset without terms."""
    return F.array_join(F.transform(found, lambda h: F.coalesce(F.lower(F.lpad(F.hex(h), 16, "0")), F.lit("-"))), "")


def with_following(docs: DataFrame, columns: list[str], blocks: int) -> DataFrame:
    """Each row with ``columns`` of the document that follows in descending doc_id order, as next_<column>.

    The first document follows the last. Documents are split into about ``blocks``
    ranges of doc_id, so that no task orders the whole table; only the first
    document of each range, one row each, is broadcast. Rows without a doc_id come last.
    """
    cuts = F.percentile_approx("doc_id", [k / blocks for k in range(1, blocks)] or [0.5], 10_000)
    bounds = F.lit(json.dumps(sorted(set(docs.agg(cuts).first()[0] or []))))
    block = F.size(F.filter(F.from_json(bounds, "array<bigint>"), lambda bound: bound < F.col("doc_id")))
    order = [F.desc_nulls_last("doc_id"), F.desc("text")]
    in_block = Window.partitionBy("block").orderBy(*order)
    rows = docs.withColumn("block", block)
    placed = rows.withColumn("next", F.lead(F.struct(*columns)).over(in_block))
    # One document a block: the first in it, which the last row of the block above needs.
    tops = materialize(docs.select("doc_id").withColumn("block", block).groupBy("block").agg(F.max("doc_id").alias("doc_id")), "block-tops")
    first = rows.join(F.broadcast(tops.select("doc_id")), "doc_id", "left_semi").groupBy("block").agg(F.max(F.struct("doc_id", *columns)).alias("head"))
    above = Window.orderBy(F.desc("block"))
    top = F.first("head").over(above.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    heads = materialize(first.select("block", F.coalesce(F.lead("head").over(above), top).alias("head")), "block-heads")
    joined = placed.join(F.broadcast(heads), "block", "left")
    return joined.select(*docs.columns, *[F.when(F.col("next").isNotNull(), F.col("next")[name]).otherwise(F.col("head")[name]).alias(f"next_{name}") for name in columns])


def compare_fingerprints(docs: DataFrame, blocks: int) -> DataFrame:
    """Fingerprint every text, an edited form of it and the next document, and compare them.

    The edited form has its last third replaced by the beginning of the next
    document. Columns: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next. A null text counts as empty;
    texts without words are all alike.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kept = lexicon(docs)
    marked = docs.withColumn("print", fingerprint(F.col("text"), kept))
    rows = with_following(marked, ["text", "print"], blocks).withColumn("n_chars", F.length("text").cast("long"))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - third), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), third))
    rows = rows.withColumn("edited", edited)
    rows = rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "print", "next_print", fingerprint(F.col("edited"), kept).alias("edited_print"))
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("print")).alias("fingerprint"), as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"), likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )
