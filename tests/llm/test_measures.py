"""Tokenizer alignment, filter interactions and personal data against plain versions of the same rules.

All texts are made up for the tests, personal data included.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sorlens.llm import alignment, filteraudit, personal, tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, part string, marks string, failed int, first string"


def table(spark, texts: list, langs=("en", "de", None)):
    """Rows with repeated and missing ids, and columns named like the operators' own."""
    rows = [(None if k % 11 == 10 else k - k % 7 // 6, text, langs[k % len(langs)], "x", "y", 3, "z") for k, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[1]], SCHEMA)


# Tokenizer alignment


@pytest.fixture(scope="module")
def vocabularies():
    return tokens.tokenizer_file("byte_bpe_50k.json"), alignment.piece_model("piece_bpe_32k.model")


def plain_alignment(texts: list, tokenizer: str, model: bytes) -> list[tuple]:
    first, second = Tokenizer.from_str(tokenizer), sentencepiece.SentencePieceProcessor(model_proto=model)
    first.encode_special_tokens = True
    entries = alignment.byte_level_entries(tokenizer), alignment.piece_entries(second)
    links, found = Counter(), []
    for text in texts:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        if not text or b"".join(entries[1][x] for x in b) != (" " + text).encode():
            found.append(None)
            continue
        ends = [{int(e): k for k, e in enumerate(np.cumsum([len(entry[x]) for x in ids]))} for entry, ids in zip(entries, (a, b))]
        shared, groups, own, i, j = sorted(ends[0].keys() & ends[1].keys()), [], [], 0, 0
        for end in shared:
            p, q = ends[0][end] + 1, ends[1][end] + 1
            groups.append(f"{','.join(map(str, a[i:p]))}|{','.join(map(str, b[j:q]))}")
            own.append((a[p - 1], b[q - 1]))
            i, j = p, q
        links.update(own)
        found.append((len(a), len(b), own, ";".join(groups)))
    best = {b: max(n for (_, other), n in links.items() if other == b) for b in {b for _, b in links}}
    return [
        (0, 0, 0, 0, 0, 0, "") if row is None else
        (row[0], row[1], len(row[2]), len(row[2]), sum(links[x] == best[x[1]] for x in row[2]), sum(links[x] for x in row[2]), sha256(row[3].encode()).hexdigest())
        for row in found
    ]


def test_alignment_against_whole_texts(spark, vocabularies):
    rng = random.Random(5)
    signs = ["the", " ", " ", "  ", "\n", "'s", "é", "漢字", "\xa0", "½", "12", "<|endoftext|>", "<s>", "-_", "\t", "Bees", "▁", "\x00", "unfathomable"]
    texts = [None, "", " ", *["".join(rng.choice(signs) for _ in range(rng.randint(1, 25))) for _ in range(150)], "long" * 3_000]
    docs = table(spark, texts).repartition(5)
    got = Counter(tuple(row)[1:] for row in alignment.align_tokenizers(docs, *vocabularies).collect())
    assert got == Counter(plain_alignment([row.text for row in docs.collect()], *vocabularies))
    assert alignment.align_tokenizers(docs.limit(0), *vocabularies).count() == 0


def test_words_are_aligned_alike_when_memory_turns_over(vocabularies):
    texts = ["some words come back and back", "other words come once", "some words come back"]
    small, large = (alignment.Aligner(*vocabularies, limit=limit) for limit in (3, 1_000))
    assert [list(small.align([text])) for text in texts] == [list(large.align([text])) for text in texts]


# Filter interactions


def test_transducer_counts_like_patterns():
    rng = random.Random(3)
    texts = ["".join(rng.choice("aAbZ é\n\t#$ 語 ") for _ in range(rng.randrange(60))) for _ in range(500)] + ["", None, " ", "ab", "ab"]
    found = filteraudit.measure_texts(pa.array(texts), filteraudit.transducer())
    for text, counts in zip(texts, found.T.tolist()):
        words = WORD.findall(text or "")
        assert counts == [len(words), len(set(words)), len(re.findall("[A-Z]", text or "")), len(text or ""), len(re.findall(r"[#$%&*|]", text or ""))]


def test_filter_orders_are_played_through(spark):
    rng = random.Random(4)
    texts = [None, "", *[" ".join(rng.choice(["word", "Two", "#", f"w{rng.random()}"][: rng.randint(1, 4)]) for _ in range(rng.choice([5, 250]))) for _ in range(40)]]
    docs = table(spark, [*texts, *texts[:12]])
    labels = spark.createDataFrame([(k, k % 2, int(k % 5 == 0)) for k in range(0, 50, 3)] + [(3, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows, order = [], lambda i: -(1 << 63) if i is None else i
    known = {k: (k % 2, k % 5 == 0 or k == 3) for k in range(0, 50, 3)}
    every = [(order(row.doc_id), row.text or "", row.lang or "") for row in docs.collect()]
    for doc, text, lang in every:
        words = WORD.findall(text)
        fails = {
            "A": len(words) < 200, "B": 2 * len(set(words)) < len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": any(other == text and i < doc for i, other, _ in every),
        }
        rows.append((lang, fails, *known.get(doc, (0, 0))))
    want, removed = {}, Counter()
    for part in {row[0] for row in rows}:
        for names in map("".join, permutations("ABCDE")):
            left, gone = [row for row in rows if row[0] == part], []
            for step, name in enumerate(names, 1):
                out = [row for row in left if row[1][name]]
                redundant, left = sum(row[1][name] for row in gone), [row for row in left if not row[1][name]]
                gone += out
                removed[part, name] += len(out)
                unique = sum(row[1][name] and sum(row[1].values()) == 1 for row in rows if row[0] == part)
                want[part, names, step] = [len(left), len(out), redundant, unique, sum(row[2] for row in out), sum(row[3] for row in out)]
    got = {tuple(row)[:3]: list(row)[3:] for row in filteraudit.audit_filters(docs, labels).collect()}
    assert got == {key: [*counts, removed[key[0], key[1][key[2] - 1]]] for key, counts in want.items()}
    assert filteraudit.audit_filters(docs.limit(0), labels.limit(0)).count() == 0


# Personal data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str) -> list[tuple]:
    found = []
    for kind, (name, pattern) in enumerate(PLAIN.items()):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match.group())
            good = {
                "email": lambda: True, "ip": lambda: all(int(part) <= 255 for part in match.group().split(".")),
                "card": lambda: 14 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 10 <= len(digits) <= 15,
            }[name]()
            found += [(match.start(), kind, match.end())] if good else []
    return sorted(found)


def test_fixed_rules_match_plain_patterns(spark):
    rng = random.Random(6)
    signs = ["a", "b.c", "@", ".", "_", " ", " ", "1.2.3.4", "999", "-", "+1", "(55) ", "4111111111111111", "é漢", "\n", "00", "5500 0000 0000 0004", "x@y.zz", ")"]
    texts = [None, "", *["".join(rng.choice(signs) for _ in range(rng.randint(1, 30))) for _ in range(400)], "a" * 50_000 + "@b", "1" * 30_000, "4111111111111111," * 1_000]
    docs = table(spark, texts)
    found = personal.find_personal_data(docs).collect()
    assert Counter((row.doc_id, str([tuple(span) for span in row.base])) for row in found) == Counter(
        (row.doc_id, str(plain_spans(row.text or ""))) for row in docs.collect()
    )
    assert all(set(row.base) <= set(row.spans) for row in found)
    assert personal.find_personal_data(docs.limit(0)).count() == 0


def test_data_next_to_other_numbers_is_found_by_the_trees(spark):
    rng = random.Random(7)

    def card() -> str:
        digits = f"{rng.randrange(10**14, 10**15)}"
        return next(digits + last for last in "0123456789" if luhn(digits + last))

    def phone() -> str:
        return f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"

    plain = [f"seen {card()} there and {phone()} too, not {rng.randrange(10**15, 10**16)} or 1.2.3.{rng.randrange(999)}" for _ in range(400)]
    merged = [(f"both {a} {b} here", [a, b]) for a, b in ((card(), card()) for _ in range(20))]
    merged += [(f"call {p} 190.137.223.204 now", [p, "190.137.223.204"]) for p in (phone() for _ in range(20))]
    texts = [*plain, *[text for text, _ in merged]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: [texts[row.doc_id][span.start : span.end] for span in row.spans] for row in personal.find_personal_data(docs).collect()}
    for k, (_, wanted) in enumerate(merged, len(plain)):
        assert found[k] == wanted
    for k, text in enumerate(plain):
        assert found[k] == [text[a:b] for a, _, b in plain_spans(text)]


def test_spans_are_written_in_order(spark):
    row = spark.createDataFrame([(1, "mail a@b.cc or 1.2.3.4")], "doc_id long, text string")
    found = personal.find_personal_data(row).select(personal.written(F.col("spans")), personal.count_of(F.col("base"), "ip")).first()
    assert tuple(found) == ("email:5:11,ip:15:22", 1)
