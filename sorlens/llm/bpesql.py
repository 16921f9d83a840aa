"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

Texts are cut into words. The bytes of a word are merged by a fold that joins the
adjacent pair of lowest rank until no pair has a rank. The ranks are a literal
inside the expression. Spark has no functions for single bytes, so a byte is
handled as the Latin-1 character of the same value, and a token as one character
whose code point grows with its rank: short strings are cheaper to change than
arrays, and characters compare as ranks do.

Frequent words are merged once and kept in a second literal of bounded size; other
words are merged where they stand. No text and no word's place is ever shuffled.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sorlens.session import materialize

# White space is Unicode's, so it is spelled out: Java's \s knows only its ASCII part.
SPACE = r"\t-\r\x{85}\p{Z}"
PATTERN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
LATIN = "ISO-8859-1"


def read_ranks(ranks: str) -> dict[str, int]:
    """Rank, which is also the id, of each piece in a rank file's text; pieces as Latin-1 characters."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return {base64.b64decode(piece).decode(LATIN): int(rank) for piece, rank in pairs}


# A word never holds a letter before a space, so these can mark keys, values and the ends of entries.
KEY, VALUE, END = "a ", "b ", "c "
EDGE, NO_RANK = "\x01", "\U0010ffff"
FIRST_SYMBOL = 256
SURROGATES = range(0xD800, 0xE000)


def symbol(rank: int) -> str:
    """The character that stands for the token of this rank."""
    code = FIRST_SYMBOL + rank
    return chr(code if code < SURROGATES.start else code + len(SURROGATES))


def symbol_ranks(symbols: Column) -> Column:
    """Ranks of a string of symbols."""

    def rank(one: Column) -> Column:
        code = F.ascii(one)  # the code point, also beyond ASCII
        return F.when(code < SURROGATES.start, code - FIRST_SYMBOL).otherwise(code - FIRST_SYMBOL - len(SURROGATES))

    return F.when(symbols == "", F.array().cast("array<int>")).otherwise(F.transform(F.split(symbols, ""), rank))


def literal_table(entries: Iterable[tuple[str, str]], size: int, unknown: str) -> tuple[Column, Callable[[Column, Column], Column]]:
    """A literal of ``size`` (a power of two) strings, each with the entries of one hash value, and the lookup of a key in it.

    Every mention of the literal adds a copy to the plan, so bind it with ``using`` for several lookups.
    """
    slots = [unknown] * size
    for key, value in entries:
        slots[xxh64_intdigest(key.encode(), 42) % size] += KEY + key + VALUE + value

    def find(table: Column, key: Column) -> Column:
        slot = F.get(table, F.xxhash64(key).bitwiseAND(F.lit(size - 1)).cast("int"))
        onward = F.call_function("substring_index", slot, F.concat(F.lit(KEY), key, F.lit(VALUE)), F.lit(-1))
        return F.substring_index(onward, KEY, 1)

    return F.split(F.lit(END.join(slots)), END), find


def pair_table(ranks: dict[str, int]) -> tuple[Column, Callable[[Column, Column], Column]]:
    """The symbol that two adjacent symbols merge into, ``NO_RANK`` if they don't."""
    cuts = ((piece[:cut], piece[cut:], rank) for piece, rank in ranks.items() for cut in range(1, len(piece)))
    pairs = ((symbol(ranks[a]) + symbol(ranks[b]), symbol(rank)) for a, b, rank in cuts if a in ranks and b in ranks)
    return literal_table(pairs, 2 << len(ranks).bit_length(), NO_RANK)


def using(value: Column, build: Callable[[Column], Column]) -> Column:
    """``build(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), build)[0]


def word_merger(ranks: dict[str, int]) -> Callable[[Column], Column]:
    """The symbols of one word, by folding ranked merges over its bytes.

    The state holds the word's symbols between two edges, and what each of them
    merges into with its right neighbour. A merge changes one place in both.
    """
    table, find = pair_table(ranks)
    single = [piece for piece in ranks if len(piece) == 1]
    two, three = F.lit(2), F.lit(3)

    def state(symbols: Column, pairs: Column) -> Column:
        return F.struct(symbols.alias("symbols"), pairs.alias("pairs"))

    def step(now: Column, merged: Callable[[Column], Column]) -> Column:
        def join(best: Column) -> Column:
            def at(place: Column) -> Column:
                def around(symbols: Column) -> Column:
                    sides = F.concat(merged(F.substr(symbols, place - 1, two)), merged(F.substr(symbols, place, two)))
                    return state(symbols, F.overlay(now["pairs"], sides, place - 1, three))

                return using(F.overlay(now["symbols"], best, place, two), around)

            return F.when(best == NO_RANK, now).otherwise(using(F.instr(now["pairs"], best), at))

        return using(F.array_min(F.split(now["pairs"], "")), join)

    def merge_by(pairs: Column, word: Column) -> Column:
        def merged(two_symbols: Column) -> Column:
            return find(pairs, two_symbols)

        found = F.translate(F.decode(word.cast("binary"), LATIN), "".join(single), "".join(symbol(ranks[piece]) for piece in single))

        def begin(symbols: Column) -> Column:
            places = F.sequence(F.lit(1), F.length(symbols) - 1)
            return state(symbols, F.array_join(F.transform(places, lambda place: merged(F.substr(symbols, place, two))), ""))

        start = using(F.concat(F.lit(EDGE), found, F.lit(EDGE)), begin)
        end = F.aggregate(F.sequence(F.lit(1), F.octet_length(word)), start, lambda now, _: step(now, merged))
        return F.replace(end["symbols"], F.lit(EDGE), F.lit(""))

    return lambda word: using(table, lambda pairs: merge_by(pairs, word))


def frequent_words(words: DataFrame, most: int, longest: int = 64) -> DataFrame:
    """The words that occur most often in the arrays ``words``: at most ``most``, none of over ``longest`` characters."""
    counts = words.select(F.explode("words").alias("word")).groupBy("word").count()
    counts = materialize(counts.where((F.col("count") > 1) & (F.length("word") <= longest)), "word-counts")
    level = F.least("count", F.lit(10_000))
    enough, total = 10_001, 0
    for row in counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect():
        total += row.words
        if total > most:
            break
        enough = row.level
    return counts.where(level >= enough).select("word")


def encode(docs: DataFrame, ranks: str, most_kept: int = 100_000) -> DataFrame:
    """(doc_id, ids) of every row, by a rank file's text, without special tokens; null counts as empty.

    The ``most_kept`` most frequent words are merged once and sent to all tasks.
    This bounds memory only: every other word is merged in its text, with the same result.
    """
    merge = word_merger(read_ranks(ranks))
    words = docs.select("doc_id", F.coalesce(F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0)), F.array().cast("array<string>")).alias("words"))
    kept = frequent_words(words, most_kept).select("word", merge(F.col("word")).alias("symbols")).collect()
    known, find = literal_table(((row.word, row.symbols) for row in kept), 1 << len(kept).bit_length(), "")
    found = F.zip_with("words", F.transform("words", lambda word: find(known, word)), lambda word, symbols: F.when(symbols == "", merge(word)).otherwise(symbols))
    return words.select("doc_id", F.array_join(found, "").alias("symbols")).select("doc_id", symbol_ranks(F.col("symbols")).alias("ids"))


def decode(ids: Column, ranks: str) -> Column:
    """The bytes that a column of ids stands for: the ids' pieces, one after the other."""
    found = read_ranks(ranks)
    pieces = [""] * (max(found.values(), default=-1) + 1)
    for piece, rank in found.items():
        pieces[rank] = piece
    table = F.from_json(F.lit(json.dumps(pieces)), "array<string>")
    return F.encode(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""), LATIN)
