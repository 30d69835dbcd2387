"""Quality rules learned as a decision list over text statistics.

Sequential covering: a rule starts empty and grows by the threshold that best
separates the bad documents from the good ones it still covers; its last
conditions are pruned again as long as held-back rows judge the shorter rule at
least as good.  The documents it covers are set aside and the next rule is
learned on the rest.  The result is a short list such as ``symbols_per_word >
0.8 and upper_share > 0.1`` that becomes one ordered ``CASE WHEN`` expression.

Learning reads counts per threshold and label, which Spark aggregates over all
labelled rows; statistics and verdicts are built-in expressions only.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import stored, words

FEATURES = ["chars_per_word", "symbols_per_word", "marks_per_word", "upper_share", "dup_line_share", "repeat_share", "distinct_share"]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(tokens: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice in the array, the first time included.

    Every window becomes one number: its hash above, its place below.  Sorted,
    equal windows are neighbours, and the places among them tell which words
    are covered.
    """

    def shift(name: str, value: Column, bits: Column) -> Column:
        return F.call_function(name, value, bits)

    def counted(tokens: Column) -> Column:
        bits = F.length(F.bin(F.size(tokens)))
        windows = F.transform(
            F.sequence(F.lit(0), F.size(tokens) - 3),
            lambda i: shift("shiftleft", F.xxhash64(tokens[i], tokens[i + 1], tokens[i + 2]), bits).bitwiseOR(i.cast("long")),
        )

        def places(ordered: Column) -> Column:
            def same(a: Column, b: Column) -> Column:
                return F.coalesce(shift("shiftright", a.bitwiseXOR(b), bits) == 0, F.lit(False))

            twice = F.filter(ordered, lambda x, i: same(x, F.get(ordered, i - 1)) | same(x, F.get(ordered, i + 1)))
            return F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(shift("shiftleft", F.lit(1).cast("long"), bits) - 1)))

        def covered(at: Column) -> Column:
            steps = F.transform(at, lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(at, i + 1) - x, F.lit(3).cast("long"))))
            return F.aggregate(steps, F.lit(0).cast("long"), lambda n, x: n + x)

        return _let(_let(F.sort_array(windows), places), covered)

    return F.when(F.size(tokens) < 4, F.lit(0).cast("long")).otherwise(_let(tokens, counted))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Counts over each whole text, added to the other columns in place of the text.

    A null, empty or blank text has zero everywhere.  ``n_symbols`` counts
    ``#*$%&|<>``, ``n_marks`` exclamation and question marks; ``n_dup_lines``
    counts lines with a word that equal an earlier line.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))

    def matches(pattern: str) -> Column:
        return (F.length(whole) - F.length(F.regexp_replace(whole, pattern, ""))).cast("long")

    counted = {"n_words", "word_chars", "n_distinct_words", "n_symbols", "n_marks", "n_upper", "n_lines", "n_dup_lines", "n_repeat_words"}
    kept = [c for c in docs.columns if c != text and c not in counted]
    return docs.select(
        *kept,
        _let(
            words(F.col(text)),
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                F.size(F.array_distinct(w)).cast("long").alias("n_distinct_words"),
                repeated_words(w).alias("n_repeat_words"),
            ),
        ).alias("_words"),
        _let(lines, lambda a: F.struct(F.size(a).cast("long").alias("n_lines"), (F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines"))).alias("_lines"),
        matches(r"[#*$%&|<>]").alias("n_symbols"),
        matches(r"[!?]").alias("n_marks"),
        matches(r"\p{Lu}").alias("n_upper"),
    ).select(*kept, "_words.*", "_lines.*", "n_symbols", "n_marks", "n_upper")


def with_features(statistics: DataFrame) -> DataFrame:
    """The shares that rules compare with thresholds; zero for a text without words."""

    def share(a: str, b: str) -> Column:
        return F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0)).cast("double")

    pairs = [("word_chars", "n_words"), ("n_symbols", "n_words"), ("n_marks", "n_words"), ("n_upper", "word_chars"), ("n_dup_lines", "n_lines"), ("n_repeat_words", "n_words"), ("n_distinct_words", "n_words")]
    return statistics.withColumns({name: share(*pair) for name, pair in zip(FEATURES, pairs, strict=True)})


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return F.col(self.feature) > self.threshold if self.above else F.col(self.feature) <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covers(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def _gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    """Information gained about bad documents by adding a condition."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def _bin(feature: str, thresholds: list[float]) -> Column:
    """How many of the thresholds the feature exceeds."""
    return F.size(F.filter(F.array(*map(F.lit, thresholds)), lambda x: x < F.col(feature)))


def _grow(rows: DataFrame, thresholds: dict[str, list[float]], max_conditions: int) -> Rule:
    rule: Rule = ()
    while len(rule) < max_conditions:
        bins = [F.struct(F.lit(f).alias("feature"), _bin(f, t).alias("bin")) for f, t in thresholds.items()]
        counts = rows.where(_covers(rule)).select("bad", F.explode(F.array(*bins)).alias("b")).groupBy("b.feature", "b.bin", "bad").count().collect()
        first = next(iter(thresholds))
        total = [sum(r["count"] for r in counts if r["feature"] == first and r["bad"] == bad) for bad in (True, False)]
        if not all(total):
            break
        gains: dict[tuple[str, bool], list[tuple[float, float]]] = {}
        for feature, cuts in thresholds.items():
            own = [r for r in counts if r["feature"] == feature]
            for k, cut in enumerate(cuts):
                over = [sum(r["count"] for r in own if r["bin"] > k and r["bad"] == bad) for bad in (True, False)]
                under = [t - o for t, o in zip(total, over, strict=True)]
                gains.setdefault((feature, True), []).append((_gain(*over, *total), cut))
                gains.setdefault((feature, False), []).append((_gain(*under, *total), cut))
        side = max(gains, key=lambda s: max(gains[s])[0])
        most = max(gains[side])[0]
        if most < 1:
            break
        equal = [cut for gain, cut in gains[side] if gain == most]  # the middle of the gap between bad and good
        rule += (Condition(*side, equal[len(equal) // 2]),)
    return rule


def _pruned(rule: Rule, held_back: DataFrame) -> tuple[Rule, int, int]:
    """The beginning of ``rule`` that does best on held-back rows, with the bad and good documents that it covers there."""
    sums = [F.sum((_covers(rule[:n]) & (F.col("bad") == bad)).cast("long")) for n in range(1, len(rule) + 1) for bad in (True, False)]
    found = [n or 0 for n in held_back.agg(*sums).first()]
    scored = [((bad + 1) / (bad + good + 2), -n, bad, good) for n, (bad, good) in enumerate(zip(found[::2], found[1::2], strict=True), 1)]
    _, n, bad, good = max(scored)
    return rule[:-n], bad, good


def learn_rules(
    labelled: DataFrame, features: list[str] = FEATURES, n_thresholds: int = 40, max_conditions: int = 4, min_precision: float = 0.9, max_rules: int = 12
) -> list[Rule]:
    """Learn when a document is bad from rows with ``features``, a boolean ``bad`` and an integer ``part``.

    Rows whose ``part`` is 0 are held back for pruning.  Learning ends when no
    rule is left that is right about ``min_precision`` of the documents it
    covers.  Without bad or without good rows the list is empty.
    """
    labelled = labelled.select("bad", "part", *features).where(F.col("bad").isNotNull())
    cuts = [(i + 0.5) / n_thresholds for i in range(n_thresholds)]
    found = labelled.agg(*[F.percentile_approx(F.when(F.col("bad") == bad, F.col(f)), cuts, 10_000) for f in features for bad in (True, False)]).first()
    rules: list[Rule] = []
    if any(quantiles is None for quantiles in found):
        return rules
    values = {f: sorted({*found[2 * i], *found[2 * i + 1]}) for i, f in enumerate(features)}
    thresholds = {f: sorted({*v, *((a + b) / 2 for a, b in zip(v, v[1:], strict=False))}) for f, v in values.items()}
    while len(rules) < max_rules:
        left = labelled
        for rule in rules:
            left = left.where(~_covers(rule))
        rule = _grow(left.where("part != 0"), thresholds, max_conditions)
        if not rule:
            break
        rule, bad, good = _pruned(rule, left.where("part = 0"))
        if not bad or bad / (bad + good) < min_precision:
            break
        rules.append(rule)
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The text of the first rule that covers a row; null when none does."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        out = F.when(_covers(rule), F.lit(" and ".join(map(str, rule)))).otherwise(out)
    return out


def judge_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace the text of every document by its statistics, ``base_failed``, ``rule`` and ``kept``.

    ``labels`` has ``key`` and ``quality`` (0 for bad); a document with several
    labels counts as bad if one says so.  ``base_failed`` marks texts under 50
    words and texts of which more than half the words are in repeated windows.
    Null and empty texts fail that base rule; repeated rows are judged alike.
    Other columns stay, but for those named like a statistic, which it replaces.
    """
    rows = with_features(stored(text_statistics(docs, text), "text-statistics"))
    quality = labels.groupBy(F.col(key).alias("_key")).agg((F.min("quality") == 0).alias("bad"))
    examples = rows.select(F.col(key).alias("_key"), *FEATURES)
    labelled = stored(examples.join(quality, "_key").select(*FEATURES, "bad", F.pmod(F.xxhash64("_key"), F.lit(3)).alias("part")), "labelled-statistics")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rules = learn_rules(labelled)
    return rows.withColumn("base_failed", failed).withColumn("rule", verdict(rules)).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def keep_good(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that ``judge_quality`` keeps, unchanged."""
    whole = docs.select(F.struct("*").alias("document"), key, text)
    return judge_quality(whole, labels, key, text).where("kept").select("document.*")
