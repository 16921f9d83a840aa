"""Find personal data: e-mail and IP addresses, card numbers and phone numbers.

Fixed patterns find most of them. They take the longest match and then check it, so
they lose data that stands next to other digits, such as two card numbers in a row.
For each match that fails its check, generators propose spans within it, which may
overlap. Boosted trees score them by their format and context, having learned from
the matches that passed or failed, and those above their kind's threshold are added.

Everything runs in Spark's own functions, each row by itself. Matches travel with
their surroundings, so the texts are read once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sorlens.session import materialize

KINDS = ("email", "ip", "card", "phone")

# Matches start where a run of their characters starts, or behind the last match, and never give characters
# back. They are those of the plain patterns, but found in one step for each character of the text.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# Spans proposed within a match that failed; those of one kind may overlap.
GENERATORS = {
    "ip": [r"(?<![0-9])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])", r"(?<![0-9])[0-9]{1,3}(?:\.[0-9]{1,3}){3}$"],
    "card": [
        r"(?<![0-9])[0-9]{14,19}(?![0-9])",
        r"(?<![0-9])[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
        r"(?<![0-9])[0-9]{4}([ -])[0-9]{6}\1[0-9]{5}(?![0-9])",
    ],
    "phone": [
        r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{2,4})[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}(?![0-9])",
        r"\+[0-9](?:[ ().-]{0,2}[0-9]){9,14}(?![0-9])",
    ],
}

NEAR = 24  # characters kept on either side of a match
SPAN = "struct<start:int,kind:int,value:string,before:string,after:string>"
FEATURES = ("kind", "digits", "groups", "longest", "fits", "cue", "glued_before", "glued_after", "number_before", "number_after")
CUES = r"(?i)\b(?:call|phone|tel|telephone|fax|mobile|card|visa|credit|account|ip|address|host|server|contact|mail|telefon|karte|tarjeta|carte)\b"


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def located(text: Column, pattern: str, kind: int, block: int = 256) -> Column:
    """Every match of ``pattern`` with its place in code points and its surroundings.

    Splitting by the pattern gives the text between matches, whose lengths add up
    to the places. They are added in blocks, so that a text with very many matches
    doesn't copy the growing list for each of them.
    """

    def places(both: Column) -> Column:
        gaps, found = both["gaps"], both["found"]

        def one(value: Column, k: Column) -> Column:
            before = F.concat(F.coalesce(F.get(found, k - 1), F.lit("")), F.get(gaps, k))
            after = F.concat(F.get(gaps, k + 1), F.coalesce(F.get(found, k + 1), F.lit("")))
            return F.struct(
                F.length(F.get(gaps, k)).alias("start"), F.lit(kind).alias("kind"), value.alias("value"),
                F.right(before, F.lit(NEAR)).alias("before"), F.left(after, F.lit(NEAR)).alias("after"),
            )

        def advance(done: Column, span: Column) -> Column:
            start = done["at"] + span["start"]
            moved = F.struct(start.alias("start"), *[span[name].alias(name) for name in ("kind", "value", "before", "after")])
            return F.struct((start + F.length(span["value"])).alias("at"), F.concat(done["spans"], F.array(moved)).alias("spans"))

        def blocks(spans: Column) -> Column:
            none = F.array().cast(f"array<{SPAN}>")
            start = F.array(F.struct(F.lit(0).alias("at"), none.alias("spans")))

            def add(done: Column, k: Column) -> Column:
                begun = F.struct(F.element_at(done, -1)["at"].alias("at"), none.alias("spans"))
                return F.concat(done, F.array(F.aggregate(F.slice(spans, k, F.lit(block)), begun, advance)))

            return F.flatten(F.transform(F.aggregate(F.sequence(F.lit(1), F.size(spans), F.lit(block)), start, add), lambda each: each["spans"]))

        return F.when(F.size(found) > 0, bound(F.transform(found, one), blocks)).otherwise(F.array().cast(f"array<{SPAN}>"))

    return bound(F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")), places)


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit is the checksum of the others: every second digit from the right counts double."""

    def add(total: Column, k: Column) -> Column:
        digit = F.substring(digits, -k, F.lit(1)).cast("int")
        return total + F.when(k % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def fits(span: Column) -> Column:
    """Whether a match passes the check of its kind."""
    size = F.length(digits_of(span["value"]))
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return (
        F.when(span["kind"] == KINDS.index("ip"), span["value"].rlike(rf"^{part}(?:\.{part}){{3}}$"))
        .when(span["kind"] == KINDS.index("card"), size.between(14, 19) & F.when(size <= 19, passes_luhn(digits_of(span["value"]))).otherwise(False))
        .when(span["kind"] == KINDS.index("phone"), size.between(10, 15))
        .otherwise(True)
    )


def features(span: Column) -> Column:
    """Format and context of a span as small integers, named by FEATURES."""
    numbers = F.regexp_extract_all(span["value"], F.lit("[0-9]+"), F.lit(0))
    values = [
        span["kind"], F.least(F.length(digits_of(span["value"])), F.lit(25)), F.least(F.size(numbers), F.lit(12)),
        F.least(F.coalesce(F.array_max(F.transform(numbers, F.length)), F.lit(0)), F.lit(20)), fits(span),
        span["before"].rlike(CUES), span["before"].rlike(r"[\p{L}\p{N}_/=]$"), span["after"].rlike(r"^[\p{L}\p{N}_/=]"),
        span["before"].rlike(r"[0-9]\s*$"), span["after"].rlike(r"^\s*[0-9]"),
    ]
    return F.struct(*[value.cast("int").alias(name) for name, value in zip(FEATURES, values)])


@dataclass
class BoostedTrees:
    """Trees of two levels that add up to a score, and the least score that each kind needs.

    A tree is (feature, limit, low, high); ``low`` and ``high`` are (feature, limit, value below, value from it on).
    """

    start: float = 0.0
    trees: list[tuple] = field(default_factory=list)
    least: dict[int, float] = field(default_factory=dict)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        for feature, limit, *sides in self.trees:
            low, high = (np.where(rows[:, f] < cut, below, above) for f, cut, below, above in sides)
            total += np.where(rows[:, feature] < limit, low, high)
        return total

    def score(self, found: Column) -> Column:
        """The same score as a column, of a struct of features."""

        def branch(feature: int, limit: int, low, high) -> Column:
            return F.when(found[FEATURES[feature]] < limit, low).otherwise(high)

        return sum((branch(f, cut, *(branch(*side) for side in sides)) for f, cut, *sides in self.trees), F.lit(self.start))

    def chosen(self, kind: Column, score: Column) -> Column:
        """Whether a score reaches the threshold of its kind; a kind without one adds nothing."""
        return F.coalesce(*[F.when(kind == k, score >= least) for k, least in self.least.items()], F.lit(False))


def best_split(rows: np.ndarray, slopes: np.ndarray, weights: np.ndarray) -> tuple[int, int, float, float]:
    """(feature, limit, step below, step from it on) of the split that gains most; steps are those of Newton's method."""
    best = (-1.0, 0, 0, 0.0, 0.0)
    for feature in range(rows.shape[1]):
        sums = [np.bincount(rows[:, feature], each, minlength=1) for each in (slopes, weights)]
        below, all_sums = [np.concatenate([[0], np.cumsum(each)]) for each in sums], [each.sum() for each in sums]
        steps = below[0] / (below[1] + 1), (all_sums[0] - below[0]) / (all_sums[1] - below[1] + 1)
        gain = steps[0] * below[0] + steps[1] * (all_sums[0] - below[0])
        limit = int(np.argmax(gain))
        if gain[limit] > best[0] + 1e-9:
            best = (float(gain[limit]), feature, limit, float(steps[0][limit]), float(steps[1][limit]))
    return best[1:]


def fit_trees(rows: np.ndarray, good: np.ndarray, times: np.ndarray, rounds: int = 40, rate: float = 0.3) -> BoostedTrees:
    """Gradient boosting with logistic loss over rows of small integers; ``times`` counts each row."""
    share = np.clip((good * times).sum() / max(times.sum(), 1), 0.01, 0.99)
    model = BoostedTrees(float(np.log(share / (1 - share))))
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-model.scores(rows)))
        slopes, weights = times * (good - chance), times * chance * (1 - chance)
        feature, limit, *_ = best_split(rows, slopes, weights)
        low = rows[:, feature] < limit
        sides = [best_split(rows[side], slopes[side], weights[side]) for side in (low, ~low)]
        model.trees.append((feature, limit, *((f, cut, rate * below, rate * above) for f, cut, below, above in sides)))
    return model


def calibrate(model: BoostedTrees, rows: np.ndarray, good: np.ndarray, times: np.ndarray, precision: float) -> None:
    """Set each kind's threshold: the least score of at least one half from which on ``precision`` of its rows are good."""
    scores = model.scores(rows)
    for kind in np.unique(rows[:, 0]):
        mine = rows[:, 0] == kind
        levels = np.unique(scores[mine & (scores >= 0)])
        right = [level for level in levels if (times * good)[mine & (scores >= level)].sum() >= precision * times[mine & (scores >= level)].sum()]
        if right:
            model.least[int(kind)] = float(right[0]) - 1e-9


def learn_spans(marked: DataFrame, precision: float = 0.99, patterns: int = 20_000) -> BoostedTrees:
    """Learn from all matches which spans are personal data.

    A match is good if it passes its kind's check. As examples of spans that take in
    a neighbour, each good one is also read with a number behind it. Only the counts
    of the ``patterns`` most frequent combinations of features reach the model. One
    document in five, by a checksum of its doc_id, sets the thresholds.
    """
    spans = marked.select((F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0).alias("held"), F.explode("marks").alias("span"))
    spans = spans.where(F.col("span.kind") != KINDS.index("email")).withColumn("good", fits(F.col("span")))
    widened = F.struct("span.start", "span.kind", F.concat("span.value", F.lit(" 190")).alias("value"), "span.before", "span.after")
    examples = spans.union(spans.where("good").select("held", widened, F.lit(False)))
    counted = examples.groupBy("held", features(F.col("span")).alias("found"), "good").agg(F.count(F.lit(1)).alias("n"))
    rows = counted.orderBy(F.desc("n"), "found", "good", "held").limit(patterns).collect()
    table = np.array([[*row["found"], row["good"], row["n"], row["held"]] for row in rows], np.int64).reshape(-1, len(FEATURES) + 3)
    held = table[:, -1] == 1
    if held.all():
        return BoostedTrees()
    seen, good, times = table[:, :-3], table[:, -3].astype(float), table[:, -2].astype(float)
    model = fit_trees(seen[~held], good[~held], times[~held])
    test = held if held.any() else ~held
    calibrate(model, seen[test], good[test], times[test], precision)
    return model


def proposed(span: Column) -> Column:
    """Spans that the generators find within a match, with its place and surroundings."""

    def moved(part: Column) -> Column:
        end = part["start"] + F.length(part["value"])
        return F.struct(
            (span["start"] + part["start"]).alias("start"), part["kind"].alias("kind"), part["value"].alias("value"),
            F.right(F.concat(span["before"], F.substring(span["value"], F.lit(1), part["start"])), F.lit(NEAR)).alias("before"),
            F.left(F.concat(F.substring(span["value"], end + 1, F.length(span["value"])), span["after"]), F.lit(NEAR)).alias("after"),
        )

    cases = F.array().cast(f"array<{SPAN}>")
    for kind, generators in GENERATORS.items():
        number = KINDS.index(kind)
        found = F.concat(*[located(span["value"], pattern, number) for pattern in generators])
        cases = F.when(span["kind"] == number, found).otherwise(cases)
    return F.transform(cases, moved)


def place(span: Column) -> Column:
    """(start, kind, end) of a span: what it is sorted and written by."""
    return F.struct(span["start"].alias("start"), span["kind"].alias("kind"), (span["start"] + F.length(span["value"])).alias("end"))


def without_overlaps(scored: Column, reach: int = 4) -> Column:
    """Of spans that overlap, the one with the highest score, then the first, then the shortest.

    ``scored`` is sorted by start. Few generators begin a span at one place, so
    only ``reach`` neighbours on either side can overlap.
    """

    def alone(span: Column, k: Column, every: Column) -> Column:
        def beats(other: Column) -> Column:
            better = (other["score"] > span["score"]) | (other["score"] == span["score"]) & (F.struct(other["start"], other["end"]) < F.struct(span["start"], span["end"]))
            return (other["start"] < span["end"]) & (span["start"] < other["end"]) & better

        return ~F.exists(F.slice(every, F.greatest(k + 1 - reach, F.lit(1)), F.lit(2 * reach + 1)), beats)

    return bound(scored, lambda every: F.filter(every, lambda span, k: alone(span, k, every)))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, base, spans) of every row: personal data found by fixed rules, and all that was found.

    Both are arrays of (start, kind, end), sorted, with places in code points, ``end``
    exclusive and ``kind`` a position in KINDS. All base spans are among ``spans``. A
    null text counts as empty and gives empty arrays. Rows are judged one by one,
    so repeated rows and ids do no harm, and an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    needs = {"email": "@", "ip": ".", "card": "", "phone": "+"}
    none = F.array().cast(f"array<{SPAN}>")
    marks = [F.when(text.contains(needs[kind]), located(text, PATTERNS[kind], k)).otherwise(none) for k, kind in enumerate(KINDS)]
    marked = materialize(docs.select("doc_id", F.concat(*marks).alias("marks")), "personal-data")
    model = learn_spans(marked)

    def scored(span: Column) -> Column:
        return F.struct(place(span)["start"].alias("start"), place(span)["end"].alias("end"), span["kind"].alias("kind"), bound(features(span), model.score).alias("score"))

    def added(failed: Column) -> Column:
        good = F.filter(F.transform(F.array_distinct(proposed(failed)), scored), lambda span: model.chosen(span["kind"], span["score"]))
        return F.transform(without_overlaps(F.array_sort(good)), lambda span: F.struct(span["start"].alias("start"), span["kind"].alias("kind"), span["end"].alias("end")))

    base = F.array_sort(F.transform(F.filter("marks", fits), place))
    extra = F.flatten(F.transform(F.filter("marks", lambda span: ~fits(span)), added))
    return marked.select("doc_id", base.alias("base"), F.array_sort(F.concat(base, extra)).alias("spans"))


def count_of(spans: Column, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda span: span["kind"] == KINDS.index(kind))).cast("long")


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", F.get(names, span["kind"]), span["start"].cast("string"), span["end"].cast("string"))), ",")
