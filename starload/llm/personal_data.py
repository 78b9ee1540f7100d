"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns with their checks (Luhn, value ranges, digit counts) give the base
spans, which are always kept. High-recall generators propose further spans: any number
written in groups, and addresses spelled with "at" and "dot". Boosted trees, fitted to
tell base spans from proposals that fail the checks, score the proposals by their format
and the words before them; a threshold calibrated for precision selects what is added. No
base span can confirm a spelled address, so the trees learn that kind from the texts'
plain addresses, rewritten in spelled form where they stand.

Everything that touches the texts is a Spark expression; the trees become one as well.
Only the features of a bounded sample of proposals reach the driver, to fit the trees.
Patterns use possessive quantifiers, and spans are placed and compared in order, so that
neither long runs of one character nor very many spans in a text take more than their share.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.sampling import hashed_sample
from starload.sources.snapshot import materialize

_LOCAL = r"[A-Za-z0-9._%+\-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9\-]++(?:\.[A-Za-z0-9\-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ \-]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9\-]+[0-9]",
}
PROPOSALS = {
    "number": r"(?<![0-9A-Za-z])[+(]?[0-9]++(?:[ ().\-]{1,2}[0-9]++){1,7}(?![0-9A-Za-z])",
    "spelled_email": r"(?i)\b[a-z0-9._\-]{1,64} ?[\[(] ?at ?[\])] ?[a-z0-9\-]{1,63}(?: ?[\[(] ?dot ?[\])] ?[a-z0-9\-]{2,63})++",
}
# A plain search that spares most texts the whole pattern.
HINTS = {"email": "@", "phone": r"\+", "spelled_email": r"(?i)[\[(] ?at ?[\])]"}
CONTEXT = r"(?i)(?:phone|tel|call|mobile|fax|cell|card|visa|pay|mail|contact|host|server|address)\W{0,3}(?:\w+\W{1,3})?\z"
CONTEXT_CHARS = 24
BLOCK = 256  # numbers folded at once
FAR = 2**31 - 1  # behind the end of any text

SAMPLE_DOCUMENTS, SAMPLE_SPANS = 20_000, 50_000  # about so many documents, at most so many proposals, fit the trees
TREES, RATE, MIN_LEAF = 40, 0.3, 20
PRECISION = 0.99
SPAN = ["start", "end", "kind", "value"]
FEATURES = ["digits", "length", "groups", "longest", "dots", "context"]


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often it uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, step, zero: int) -> Column:
    """For each of many numbers, ``step`` folded over all before it. An array that grows by one
    is copied each time, so long ones are folded in blocks whose own totals are folded first."""
    def fold(numbers: Column, start: Column) -> Column:
        state = F.struct(start.alias("now"), F.filter(F.array(F.lit(0)), lambda x: F.lit(False)).alias("before"))
        return F.aggregate(numbers, state, lambda s, x: F.struct(
            step(s["now"], x).alias("now"), F.concat(s["before"], F.array(s["now"])).alias("before")), lambda s: s["before"])

    def fold_blocks(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda numbers: F.aggregate(numbers, F.lit(zero), step))
        return F.flatten(F.zip_with(blocks, fold(totals, F.lit(zero)), fold))

    starts = lambda v: F.sequence(F.lit(1), F.greatest(F.size(v), F.lit(1)), F.lit(BLOCK))
    return _let(_let(values, lambda v: F.transform(starts(v), lambda i: F.slice(v, i, BLOCK))), fold_blocks)


def matches(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost non-overlapping matches: array<struct<start, end, kind, value, before>>, in code
    points; ``before`` is what directly precedes a match, back to the one before it at most."""
    no_span = F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), *[F.lit("").alias(c) for c in ("kind", "value", "before")])

    def span(one: Column, before: Column) -> Column:
        start = before + F.length(one["between"])
        value = F.coalesce(one["found"], F.lit(""))  # the text after the last match has none
        return F.struct(start.alias("start"), (start + F.length(value)).alias("end"), F.lit(kind).alias("kind"), value.alias("value"),
                        F.substring(one["between"], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"))

    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    size = lambda one: F.length(one["between"]) + F.coalesce(F.length(one["found"]), F.lit(0))
    placed = _let(pairs, lambda p: F.zip_with(p, running(F.transform(p, size), lambda a, b: a + b, 0), span))
    spans = F.filter(placed, lambda s: s["value"] != "")
    return F.when(text.rlike(HINTS[kind]), spans).otherwise(F.filter(F.array(no_span), lambda s: F.lit(False))) if kind in HINTS else spans


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """True if the digits' Luhn sum is a multiple of ten."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def is_valid(span: Column) -> Column:
    """The check of each base kind beyond its pattern."""
    value, n = span["value"], F.length(_digits(span["value"]))
    parts_fit = ~F.exists(F.split(value, r"\."), lambda part: ~part.rlike(r"\A0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})\z"))
    return (F.when(span["kind"] == "ip", parts_fit)
            .when(span["kind"] == "card", F.when(n.between(12, 19), luhn(_digits(value))).otherwise(False))
            .when(span["kind"] == "phone", n.between(9, 15)).otherwise(True))


def _with_features(spans: Column) -> Column:
    def describe(s: Column) -> Column:
        groups = F.regexp_extract_all(s["value"], F.lit("[0-9]+"), F.lit(0))
        return F.struct(
            s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["value"].alias("value"),
            F.length(_digits(s["value"])).alias("digits"), F.length(s["value"]).alias("length"), F.size(groups).alias("groups"),
            F.array_max(F.transform(groups, F.length)).alias("longest"),
            F.length(F.regexp_replace(s["value"], r"[^.]", "")).alias("dots"), s["before"].rlike(CONTEXT).cast("int").alias("context"))
    return F.transform(spans, describe)


def _spelled(emails: Column) -> Column:
    """Plain addresses as they would look spelled with "at" and "dot", if they can be."""
    def rewrite(s: Column) -> Column:
        value = F.concat_ws(" [at] ", F.substring_index(s["value"], "@", 1),
                            F.regexp_replace(F.substring_index(s["value"], "@", -1), r"\.", " [dot] "))
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit("spelled_email").alias("kind"), value.alias("value"), s["before"].alias("before"))
    return F.filter(F.transform(emails, rewrite), lambda s: s["value"].rlike(rf"\A(?:{PROPOSALS['spelled_email']})\z"))


def find_candidates(docs: DataFrame) -> DataFrame:
    """doc_id, the valid ``base`` spans, all ``proposed`` spans with their features, and
    ``examples`` of spelled addresses, made from the plain ones, with theirs.

    The result is written and reread: it is all that later steps need of the texts, which
    are so read once.
    """
    plain = lambda s: F.struct(*[s[f].alias(f) for f in SPAN])
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = text.select("*", *[matches(F.col("text"), p, k).alias(k) for k, p in {**PATTERNS, **PROPOSALS}.items()])
    return materialize(found.select("doc_id", F.transform(F.concat(*[F.filter(k, is_valid) for k in PATTERNS]), plain).alias("base"),
                                    _with_features(F.concat(*PROPOSALS)).alias("proposed"),
                                    _with_features(_spelled(F.col("email"))).alias("examples")), "spans")


def _against_base(proposed: Column, base: Column, reach: int) -> Column:
    """Each proposal as ``p``, by start, with the latest end (``end_before``) of the base spans that
    start up to ``reach`` after it, and the earliest start (``start_after``) of all later ones."""
    none = F.get(F.filter(proposed, lambda p: F.lit(False)), F.lit(0))
    marked = _let(none, lambda none: F.transform(base, lambda b: F.struct(
        (b["start"] - reach).alias("at"), F.lit(0).alias("which"), b["end"].alias("end"), none.alias("p"))))
    ranked = F.array_sort(F.concat(marked, F.transform(proposed, lambda p: F.struct(
        p["start"].alias("at"), F.lit(1).alias("which"), F.lit(0).alias("end"), p.alias("p")))))

    def compare(ranked: Column) -> Column:
        ends = running(F.transform(ranked, lambda r: r["end"]), lambda a, b: F.greatest(a, b), -1)
        starts = F.transform(F.reverse(ranked), lambda r: F.when(r["which"] == 0, r["at"] + reach).otherwise(FAR))
        both = F.arrays_zip(ranked.alias("r"), ends.alias("end_before"), F.reverse(running(starts, lambda a, b: F.least(a, b), FAR)).alias("start_after"))
        return F.transform(F.filter(both, lambda x: x["r"]["which"] == 1), lambda x: F.struct(
            x["r"]["p"].alias("p"), x["end_before"].alias("end_before"), x["start_after"].alias("start_after")))

    return _let(ranked, compare)


def _apart(proposed: Column, base: Column) -> Column:
    """Proposals that no base span overlaps."""
    free = F.filter(_against_base(proposed, base, 0), lambda x: (x["end_before"] <= x["p"]["start"]) & (x["start_after"] >= x["p"]["end"]))
    return F.when(F.size(base) == 0, proposed).otherwise(F.transform(free, lambda x: x["p"]))


class Trees:
    """Gradient-boosted trees of depth two for the logistic loss, on few, whole-number features.

    ``kinds`` numbers each row's kind of proposal; each kind has a threshold of its own.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, kinds: np.ndarray):
        self.start = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        self.splits: list[tuple] = []
        score = np.full(len(y), self.start)
        for _ in range(TREES if len(y) else 0):
            p = 1 / (1 + np.exp(-score))
            tree = self._grow(x, y - p, p * (1 - p), 2)
            self.splits.append(tree)
            score += self._value(tree, x)
        self.thresholds = {kind: self._calibrate(score[kinds == i], y[kinds == i]) for i, kind in enumerate(PROPOSALS)}

    def _grow(self, x, gradient, weight, depth):
        leaf = RATE * gradient.sum() / (weight.sum() + 1)
        best = (1e-6, None)
        for f in range(x.shape[1] * (depth > 0)):
            for cut in np.unique(x[:, f])[:-1]:
                left = x[:, f] <= cut
                if min(left.sum(), (~left).sum()) < MIN_LEAF:
                    continue
                gain = sum(gradient[s].sum() ** 2 / (weight[s].sum() + 1) for s in (left, ~left)) - gradient.sum() ** 2 / (weight.sum() + 1)
                if gain > best[0]:
                    best = (gain, (f, int(cut), left))
        if best[1] is None:
            return (float(leaf),)
        f, cut, left = best[1]
        return (f, cut, *(self._grow(x[s], gradient[s], weight[s], depth - 1) for s in (left, ~left)))

    def _value(self, tree, x):
        if len(tree) == 1:
            return np.full(len(x), tree[0])
        return np.where(x[:, tree[0]] <= tree[1], self._value(tree[2], x), self._value(tree[3], x))

    @staticmethod
    def _calibrate(score: np.ndarray, y: np.ndarray) -> float:
        """The lowest score from which on the wanted share of the sample is personal data."""
        order = np.argsort(-score, kind="stable")
        precise = np.cumsum(y[order]) >= PRECISION * np.arange(1, len(y) + 1)
        last = np.append(np.diff(score[order]) != 0, True)[:len(y)]
        good = np.flatnonzero(precise & last)
        return float(score[order][good[-1]]) if len(good) else float("inf")

    def score(self, span: Column) -> Column:
        """The trees as one Spark expression over a span's features."""
        def value(tree) -> Column:
            if len(tree) == 1:
                return F.lit(tree[0])
            return F.when(span[FEATURES[tree[0]]] <= tree[1], value(tree[2])).otherwise(value(tree[3]))
        return sum((value(t) for t in self.splits), F.lit(self.start))

    def accept(self, span: Column) -> Column:
        """True if the span's score reaches the threshold of its kind."""
        least = F.element_at(F.create_map(*[F.lit(x) for pair in self.thresholds.items() for x in pair]), span["kind"])
        return self.score(span) >= least - 1e-9


def fit_trees(candidates: DataFrame) -> Trees:
    """Trees that tell numbers confirmed by a base span, and examples of spelled addresses,
    from unconfirmed numbers."""
    def describe(p: Column, confirmed: Column) -> Column:
        kind = F.when(p["kind"] == "number", 0).otherwise(1)
        return F.struct(*[p[f].alias(f) for f in FEATURES], kind.alias("which"), confirmed.cast("int").alias("confirmed"))

    # A base span may leave out a bracket or sign at either end of a number.
    numbers = F.transform(_against_base(F.filter("proposed", lambda p: p["kind"] == "number"), F.col("base"), 1),
                          lambda x: describe(x["p"], x["p"]["end"] <= x["end_before"] + 1))
    spelled = F.transform("examples", lambda p: describe(p, F.lit(True)))
    known = hashed_sample(candidates, SAMPLE_DOCUMENTS).select(F.explode(F.concat(numbers, spelled)).alias("p"))
    rows = np.array([tuple(r) for r in known.select("p.*").limit(SAMPLE_SPANS).collect()], dtype=float).reshape(-1, len(FEATURES) + 2)
    return Trees(rows[:, :-2], rows[:, -1], rows[:, -2])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, ``base`` and ``added`` spans (start, end, kind, value) of every document.

    Offsets count code points, ends are exclusive. Added kinds are "number" and
    "spelled_email". Null texts are empty and hold nothing; rows with repeated or null
    IDs stay separate rows; an empty table gives an empty result; other columns of
    ``docs`` are ignored.
    """
    candidates = find_candidates(docs)
    trees = fit_trees(candidates)
    likely = F.filter(_apart(F.col("proposed"), F.col("base")), trees.accept)
    return candidates.select("doc_id", "base", F.transform(
        likely, lambda s: F.struct(*[s[f].alias(f) for f in SPAN])).alias("added"))


def span_list(spans: Column) -> Column:
    """kind:start:end of all spans by start, then kind in the order given above, comma-joined."""
    kinds = F.array(*[F.lit(k) for k in [*PATTERNS, *PROPOSALS]])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
