"""Training-data operators against brute-force versions, round trips and held-out accuracy.

All texts here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sorlens.llm import arrow, bpecount, bpesql, imatch, licenses, linededup, packing, quality, simhash, tokens, toxicity
from sorlens.session import new_run_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, bits string, n_dropped string"
LINE = "A line of more than forty characters that many documents share"
SIGNS = ["the", " ", "  ", "\n", "'s", "é", "漢字", " ", " ", "\x1c", "½", "12", "<|endoftext|>", "-_", "\t", "Bee"]
# The split pattern that the rank files are made for.
TIKTOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def random_texts(count: int, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(SIGNS) for _ in range(rng.randint(0, 30))) for _ in range(count)]


@pytest.fixture(scope="module")
def byte_bpe() -> str:
    return tokens.tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, empty, repeated and long texts, and columns named like the operators' own."""
    texts = [None, "", " \n ", LINE, *[f"{LINE.upper()} \nown line {k}" for k in range(6)], "word " * 5_000, *random_texts(30)]
    rows = [(k, t, "en" if k % 3 else None, "web", len(t or ""), "x", "y") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, "a text without an id", None, None, None, None, None)], COLUMNS)


def operators(byte_bpe, labels):
    ranks = tokens.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return {
        "tokens": lambda d: tokens.token_table_positions(d, byte_bpe),
        "packing": lambda d: packing.pack_documents(d, byte_bpe, 2),
        "counts": lambda d: bpecount.count_tokens(d, byte_bpe),
        "near copies": lambda d: simhash.near_duplicates(d, 3),
        "drop near copies": lambda d: simhash.drop_near_duplicates(d, 3),
        "lines": linededup.drop_repeated_lines,
        "quality": quality.judge_quality,
        "drop poor": quality.drop_poor_texts,
        "toxicity": lambda d: toxicity.score_toxicity(d, labels),
        "drop toxic": lambda d: toxicity.drop_toxic(d, labels),
        "fingerprints": lambda d: imatch.compare_fingerprints(d, 3),
        "byte pairs": lambda d: bpesql.encode(d, ranks),
        "licences": lambda d: licenses.scan_licences(d.withColumn("path", F.concat(F.lit("a/"), "doc_id"))),
    }


def test_empty_and_odd_tables(spark, docs, byte_bpe):
    labels = spark.createDataFrame([(3, 1), (4, 0), (99, 1), (None, None)], "doc_id long, toxic int")
    every = docs.count()
    for name, operator in operators(byte_bpe, labels).items():
        assert operator(docs.limit(0)).count() == 0, name
        found = operator(docs)
        if name.startswith("drop") or name == "lines":
            assert found.columns == docs.columns, name
        if name in ("tokens", "counts", "near copies", "lines", "quality", "toxicity", "fingerprints", "byte pairs"):
            assert found.count() == every, name


def test_token_table(spark, docs, byte_bpe):
    library = Tokenizer.from_str(byte_bpe)
    once = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    path = new_run_dir(spark, "ids")
    tokens.write_token_table(once, path, byte_bpe, 0)
    got = {r.doc_id: r for r in tokens.token_positions(spark, path).collect()}
    start = 0
    for row in once.orderBy("doc_id").collect():
        ids = [*library.encode(row.text or "", add_special_tokens=False).ids, 0]
        found = got[row.doc_id]
        assert (found.start, found.n_tokens, found.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert [r.doc_id for r in tokens.read_token_table(spark, path, [5]).collect()] == [5]


def test_batches_are_cut_by_rows_and_bytes():
    batch = pa.RecordBatch.from_pydict({"text": ["a" * n if n else None for n in (1, 0, 50, 3, 3, 3, 3, 3)]})
    assert [piece.num_rows for piece in arrow.pieces([batch, batch.slice(0, 0)], rows=4, size=10)] == [2, 1, 3, 2]


def test_texts_under_one_id_follow_each_other_in_the_file(spark, byte_bpe):
    rows = spark.createDataFrame([(7, f"text {'more ' * k}") for k in range(12)], "doc_id long, text string")
    path = new_run_dir(spark, "ids")
    tokens.write_token_table(rows, path, byte_bpe, 0)
    stored = [r.ids for r in tokens.read_token_table(spark, path).coalesce(1).orderBy("place").collect()]
    starts = {(r.start, r.n_tokens) for r in tokens.token_positions(spark, path).collect()}
    assert starts == {(sum(map(len, stored[:k])), len(ids)) for k, ids in enumerate(stored)}


def test_words_are_encoded_and_counted_like_whole_texts(byte_bpe):
    encoder, counter = tokens.WordEncoder(byte_bpe, limit=20), bpecount.WordCounter(byte_bpe, limit=20)
    found = random_texts(2_000, seed=2)
    encoded = [ids for k in range(0, len(found), 50) for ids in encoder.encode_all(found[k : k + 50], at_once=7)]
    for text, got in zip(found, encoded):
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert got == np.array(ids, "<u4").tobytes(), repr(text)
        assert counter.total(text) == len(ids), repr(text)


def test_packing_keeps_every_piece_once(docs, byte_bpe):
    rows = packing.pack_documents(docs, byte_bpe, 2, capacity=64, block_pieces=50).toPandas().sort_values(["sequence_id", "offset"])
    lengths = rows.groupby("sequence_id")["length"]
    assert lengths.sum().max() <= 64
    assert (lengths.cumsum() - rows["length"] == rows["offset"]).all()
    assert rows["length"].sum() == bpecount.count_tokens(docs, byte_bpe).agg(F.sum("n_tokens")).first()[0] + docs.count()


def test_exchanges_empty_bins_that_best_fit_leaves():
    assert len(packing.pack_lengths([6, 4, 4, 3, 3], 10)) == 2
    bins = packing.Bins(10)
    bins.lengths, bins.items, bins.room = [6, 2, 5, 3, 4], [[0, 1], [2, 3], [4]], [2, 2, 6]
    before = sum((10 - room) ** 2 for room in bins.room)
    bins.search()
    assert sum((10 - room) ** 2 for room in bins.room) > before
    assert len([items for items in bins.items if items]) == 2
    assert all(sum(bins.lengths[i] for i in items) == 10 - room for items, room in zip(bins.items, bins.room))


@pytest.mark.parametrize("segments", [None, 7])
def test_near_duplicate_groups_against_all_pairs(spark, segments):
    rng = random.Random(3)
    bits = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(200):
        bits.append(rng.choice(bits) ^ 1 << rng.randrange(64) ^ (1 << rng.randrange(64) if rng.random() < 0.7 else 0))
    bits = list(dict.fromkeys(bits))
    group = list(range(len(bits)))
    for a in range(len(bits)):
        for b in range(a):
            if (bits[a] ^ bits[b]).bit_count() <= 2 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = [(int(np.uint64(x).view(np.int64)), k) for k, x in enumerate(bits)]
    found = dict(simhash.components(simhash.near_links(spark.createDataFrame(rows, "bits long, node long"), segments=segments)).collect())
    assert [found.get(k, k) for k in range(len(bits))] == group


def test_one_of_each_group_of_copies_stays(spark):
    texts = ["one two three four five"] * 3 + ["quite another text than the others are"]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)] + [(0, texts[0]), (None, texts[0])], "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in simhash.drop_near_duplicates(rows, 3).collect()) == ["0", "3", "None"]


@pytest.mark.parametrize("pass_bytes", [1, 1 << 20])
def test_repeated_lines(spark, pass_bytes):
    other = "Another long line that every document holds, at the end of it"
    texts = {k: f"{LINE}\nshort\n own {k} {LINE}\n {other.upper()}\t" for k in range(6)} | {6: LINE.lower(), 7: None}
    rows = linededup.drop_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), dropped="gone", pass_bytes=pass_bytes)
    found = {r.doc_id: (r.text, r.gone) for r in rows.collect()}
    assert found[0] == (f"short\n own 0 {LINE}", 2)
    assert found[5] == (f"short\n own 5 {LINE}\n {other.upper()}\t", 1)
    assert found[6] == (LINE.lower(), 0) and found[7] == (None, 0)


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 20_000).astype(np.uint64)
    numbers = linededup.PerfectHash.build(keys)
    assert sorted(numbers(keys)) == list(range(20_000))


def test_repeated_words_against_all_windows():
    rng = random.Random(4)
    for _ in range(200):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randint(0, 40))]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        marked = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        assert quality.repeated_words(words) == len(marked)


def test_quality_rejects_outliers_and_keeps_the_rest(spark):
    rng = random.Random(5)
    plain = [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(30, 300))) for _ in range(300)]
    junk = [text.replace(" ", " ### ", 40) for text in plain[:5]]
    rows = [(k, t, "en", "web") for k, t in enumerate([*plain, *junk, "too short"])]
    kept = {r.doc_id for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).where("kept").collect()}
    assert not kept & set(range(300, 306))
    assert len(kept) >= 298


def test_small_sources_and_languages_are_judged_too(spark):
    rng = random.Random(9)
    plain = [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(30, 300))) for _ in range(340)]
    places = [("en", "web")] * 300 + [("en", "small")] * 20 + [("es", "web")] * 20
    rows = [(k, text, *place) for k, (text, place) in enumerate(zip(plain, places))]
    rows += [(k, plain[k - 400].replace(" ", " ### ", 40), *place) for k, place in ((400, ("en", "small")), (401, ("es", "web")), (402, ("fr", None)))]
    kept = {r.doc_id for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).where("kept").collect()}
    assert not kept & {400, 401, 402}
    assert len(kept) >= 336


def test_toxicity_on_held_out_documents(spark):
    docs, labels = (spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", f"{name}.parquet")) for name in ("documents", "labels"))
    # Texts of quality 0 are junk in this table, and their toxic labels do not follow from the words.
    rows = toxicity.score_toxicity(docs, labels).join(labels, "doc_id").where("held_out and quality = 1").toPandas()
    assert ((rows["predicted"] == 1) & (rows["toxic"] == 1)).sum() >= 0.95 * (rows["toxic"] == 1).sum()
    assert ((rows["predicted"] == 1) & (rows["toxic"] == 0)).sum() <= 0.02 * (rows["toxic"] == 0).sum()


def test_fingerprints(spark):
    rng = random.Random(6)
    texts = [" ".join(f"w{int(rng.paretovariate(0.5)) % 3_000}" for _ in range(200)) for _ in range(120)] + ["", None]
    texts.append(texts[0])
    rows = {r.doc_id: r for r in imatch.compare_fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4).collect()}
    for k, row in rows.items():
        text, following = texts[k] or "", texts[k - 1] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[0].fingerprint == rows[122].fingerprint and rows[121].near_next == 1
    assert np.mean([rows[k].near_edited for k in range(120)]) > 3 * np.mean([rows[k].near_next for k in range(1, 120)])


def test_fingerprints_of_a_large_group_of_near_copies(spark):
    rng = random.Random(8)
    words = [f"w{k}" for k in range(5_000)]
    base = rng.sample(words, 200)
    texts = []
    for k in range(900):
        text = list(base) if k % 3 < 2 else rng.sample(words, 200)
        for place in rng.sample(range(200), 4):
            text[place] = rng.choice(words)
        texts.append(" ".join(text))
    texts += [" ".join(f"only{k}x{n}" for n in range(200)) for k in range(0, 60)]
    rows = {r.doc_id: r for r in imatch.compare_fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4).collect()}
    assert np.mean([rows[k].near_next for k in range(1, 900, 3)]) > 0.7  # two near copies
    assert np.mean([rows[k].near_edited for k in range(3, 900, 3)]) > 0.3  # a near copy that ends like another text
    assert np.mean([rows[k].near_next for k in range(3, 900, 3)]) < 0.1
    assert rows[900].near_edited > 0.1  # words that no other text has, then the end of a near copy


@pytest.mark.parametrize("most_kept", [0, 20, 100_000])
def test_byte_pairs_round_trip(spark, most_kept):
    ranks = tokens.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    pairs = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines())}
    library = tiktoken.Encoding("multi", pat_str=TIKTOKEN_PATTERN, mergeable_ranks=pairs, special_tokens={})
    rng = random.Random(3)
    long_word = "".join(rng.choice("abcdehinorstu") for _ in range(1_500))
    marks = ["a b c a ", "a  b", "\x01", "a \x01b \x01\x01", "\U0010ffff", "\u0101\u0102", "\n\n a b \n"]  # characters that the encoder gives a meaning
    texts = dict(enumerate([None, long_word, *marks, *marks, *random_texts(300, seed=7)]))
    coded = bpesql.encode(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), ranks, most_kept)
    for row in coded.withColumn("bytes", bpesql.decode(F.col("ids"), ranks)).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text), repr(text)
        assert bytes(row.bytes) == text.encode()


def test_byte_pairs_of_rows_that_share_an_id(spark):
    ranks = tokens.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    texts = ["one text", "quite another text", "quite another text", None]
    coded = bpesql.encode(spark.createDataFrame([(k, t) for k in (None, 7) for t in texts], "doc_id long, text string"), ranks)
    found = [(r.doc_id, bytes(r.bytes).decode()) for r in coded.withColumn("bytes", bpesql.decode(F.col("ids"), ranks)).collect()]
    assert sorted(found, key=str) == sorted([(k, t or "") for k in (None, 7) for t in texts], key=str)


def test_licences_are_found_and_inherited(spark):
    files = {
        "p/LICENSE": "Copyright the authors\n\nReleased under the MIT License.",
        "p/a/b/one.py": "import os",
        "p/a/two.py": "# Licensed under the Apache License, Version 2.0.\nimport os",
        "p/vendor/COPYING": "This work is licensed under the GNU General Public License, version 3.",
        "p/vendor/x/three.c": None,
        "q/four.c": "the license of the car is under the seat",
    }
    rows = licenses.scan_licences(spark.createDataFrame(list(files.items()), "path string, text string")).collect()
    found = {r.path: (r.licence, r.licensed_by) for r in rows}
    assert found["p/a/b/one.py"] == ("MIT", "p") and found["p/a/two.py"] == ("Apache-2.0", None)
    assert found["p/vendor/x/three.c"] == ("GPL-3.0-only", "p/vendor") and found["q/four.c"] == (None, None)


def test_licence_texts_and_headers(spark):
    notices = {licence: text for licence, text in licenses.NOTICES}
    opening = "Copyright (c) 2020, A. Writer\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n"
    clauses = "1. Redistributions of source code must retain the above copyright notice, this\n   list of conditions and the following disclaimer.\n\n2. Redistributions in binary form must reproduce the above copyright notice,\n   this list of conditions and the following disclaimer in the documentation\n   and/or other materials provided with the distribution.\n\n"
    third = "3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote products derived from\n   this software without specific prior written permission.\n"
    header = "# A tool.\n# Copyright (C) 2020 A. Writer\n#\n# " + notices["GPL-3.0-or-later"].replace(", ", ",\n# ") + "\n#\n# This program is distributed in the hope that it will be useful.\nimport os"
    files = {
        "BSD-2-Clause": opening + clauses,
        "BSD-3-Clause": opening + clauses + third,
        "ISC": "ISC License\n\n" + notices["ISC"].replace(", ", ",\n"),
        "GPL-3.0-or-later": header,
        "GPL-2.0-or-later": header.replace("version 3", "version 2"),
        "GPL-3.0-only": "  GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n" + notices["GPL-3.0-or-later"],
        "MIT": "// SPDX-License-Identifier: MIT\nint x;",
        "Zlib OR Apache-2.0": "/* SPDX-License-Identifier: Zlib OR Apache-2.0 */",
    }
    rows = licenses.scan_licences(spark.createDataFrame(list(files.items()), "path string, text string")).collect()
    assert {r.path: r.own for r in rows} == {licence: licence for licence in files}


def test_pipeline_keeps_the_columns_of_documents(spark, odd_root):
    import corpus_pipeline

    root = odd_root
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        following = stage(spark, docs, root)
        assert following.schema.simpleString() == docs.schema.simpleString()
    assert 0 < corpus_pipeline.run(spark, root).select("doc_id").distinct().count() < docs.count()
