"""Quality filter for documents: a learned decision list over text statistics.

The list is learned by sequential covering. A rule is a conjunction of
thresholds on statistics; it grows on two thirds of the labelled documents, one
condition at a time, and is pruned on the other third. Documents that a rule
covers are set aside before the next rule is learned. The result reads as an
ordered list of rules and is applied as one conditional expression.

Everything runs as built-in expressions and aggregates. The learner only sees
counts per statistic and interval, whatever the number of documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onboardkit.llm.scratch import Scratch

#: White space between words: space and \t to \r.
SPACE = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "[#*$%&|<>]+"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PCT = 30

#: Most labelled documents that rules are learned from, the first by hash of their id.
LEARN_FROM = 20_000
#: Thresholds tried for each statistic: its quantiles among labelled documents.
THRESHOLDS = 24
MAX_RULES = 8
MAX_CONDITIONS = 3
#: Labelled documents that a rule must cover in the pruning part.
MIN_COVERED = 5
#: Share of low-quality documents among those that a rule covers, at least.
MIN_PRECISION = 0.9


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(hashes: Column) -> Column:
    """Words that lie in windows found twice or more, from the hashes of all windows."""
    def covered(ordered: Column) -> Column:
        last = F.size(ordered) - 1
        again = F.filter(ordered, lambda x, i: (
            (i > 0) & (F.get(ordered, i - 1)["hash"] == x["hash"])
            | (i < last) & (F.get(ordered, i + 1)["hash"] == x["hash"])))
        places = F.array_sort(F.transform(again, lambda x: x["place"]))
        start = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW_WORDS).alias("place"))
        return F.aggregate(places, start, lambda seen, place: F.struct(
            (seen["words"] + F.least(F.lit(WINDOW_WORDS), place - seen["place"])).alias("words"),
            place.alias("place")))["words"]

    ordered = F.array_sort(F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("place"))))
    unique = F.size(F.array_distinct(hashes)) == F.size(hashes)
    return F.when(unique, 0).otherwise(_let(ordered, covered))


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a struct column ``stats`` with the statistics of each whole text.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters
    of ``#*$%&|<>``; ``n_capitals``, letters A to Z; ``n_dup_lines``, lines with a
    word that equal an earlier line; ``n_repeat_words``, words in runs of eight
    that occur again in the text. All are 0 for a null or blank text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keep = [F.col(f"`{name}`") for name in docs.columns]
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    split = docs.select(*keep, F.filter(F.split(text, SPACE), lambda w: w != "").alias("_words"),
                        lines.alias("_lines"))
    kept = [F.col(f"`{name}`") for name in docs.columns]
    joined = split.select(*kept, F.size("_words").alias("_n"), F.array_join("_words", "").alias("_joined"),
                          (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("_dup"),
                          F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"))
    windows = _let(F.col("_hashes"), lambda h: F.transform(
        F.sequence(F.lit(1), F.size(h) - WINDOW_WORDS + 1),
        lambda i: F.xxhash64(F.slice(h, i, WINDOW_WORDS))))
    windows = F.when(F.col("_n") >= WINDOW_WORDS, windows).otherwise(F.array().cast("array<bigint>"))
    counted = joined.select(*kept, "_n", "_joined", "_dup", windows.alias("_windows"),
                            F.length("_joined").alias("_chars"))

    def removed(pattern: str) -> Column:
        return F.col("_chars") - F.length(F.regexp_replace("_joined", pattern, ""))

    long = {"n_words": F.col("_n"), "word_chars": F.col("_chars"), "n_symbols": removed(SYMBOLS),
            "n_capitals": removed("[A-Z]+"), "n_dup_lines": F.col("_dup"),
            "n_repeat_words": _repeated_words(F.col("_windows"))}
    return counted.select(*kept, F.struct(*(c.cast("long").alias(k) for k, c in long.items())).alias("stats"))


def features(stats: Column) -> dict[str, Column]:
    """The numbers that rules set thresholds on."""
    words = F.greatest(stats["n_words"], F.lit(1))
    chars = F.greatest(stats["word_chars"], F.lit(1))
    return {
        "words": stats["n_words"].cast("double"),
        "word length": stats["word_chars"] / words,
        "symbol share": stats["n_symbols"] / chars,
        "capital share": stats["n_capitals"] / chars,
        "repeated lines": stats["n_dup_lines"].cast("double"),
        "repeated word share": stats["n_repeat_words"] / words,
    }


def base_failed(stats: Column) -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (stats["n_words"] < MIN_WORDS) | (
        stats["n_repeat_words"] * 100 > stats["n_words"] * MAX_REPEATED_PCT)


@dataclass(frozen=True)
class Condition:
    """A feature is at least (``above``) or below a threshold."""

    feature: str
    above: bool
    threshold: float

    def column(self, values: dict[str, Column]) -> Column:
        value = values[self.feature]
        return value >= self.threshold if self.above else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def _covers(rule: Rule, values: dict[str, Column]) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column(values)
    return out


def first_match(rules: list[Rule], stats: Column) -> Column:
    """Number of the first rule that covers a document, from 1; null if none does."""
    values = features(stats)
    out = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(_covers(rule, values), number).otherwise(out)
    return out


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]], held: tuple[float, float]) -> Condition | None:
    """The condition with the highest information gain over the rows."""
    pieces = F.explode(F.array(*(
        F.struct(F.lit(name).alias("feature"), sum((F.col(f"`{name}`") >= c).cast("int") for c in cuts[name]).alias("above"))
        for name in cuts if cuts[name])))
    counts = (rows.select("bad", pieces.alias("at")).groupBy("at.feature", "at.above")
              .agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")).collect())
    before = math.log2(held[0] / (held[0] + held[1]))
    best, found = 1e-9, None
    for name, thresholds in cuts.items():
        own = sorted((r["above"], r["bad"], r["good"]) for r in counts if r["feature"] == name)
        for k, threshold in enumerate(thresholds, 1):
            for above in (True, False):
                side = [x for x in own if (x[0] >= k) == above]
                bad, good = sum(x[1] for x in side), sum(x[2] for x in side)
                gain = bad * (math.log2(bad / (bad + good)) - before) if bad else 0
                if gain > best:
                    best, found = gain, Condition(name, above, threshold)
    return found


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Learn rules for rejecting documents, most useful first.

    ``labelled`` has ``doc_id, stats`` and ``quality`` (1 good, 0 not). Rows whose
    label is null or another number are left out. Without documents of both
    kinds there are no rules.
    """
    scratch = Scratch(labelled.sparkSession, "quality-rules")
    values = features(F.col("stats"))
    rows = (labelled.where("quality in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(LEARN_FROM)
            .select((F.xxhash64("doc_id", F.lit("prune")) % 3 == 0).alias("prune"),
                    (1 - F.col("quality")).cast("long").alias("bad"), *(c.alias(k) for k, c in values.items())))
    rows = scratch.save(rows)
    steps = [k / (THRESHOLDS + 1) for k in range(1, THRESHOLDS + 1)]
    quantiles = rows.groupBy("bad").agg(*(F.percentile_approx(f"`{k}`", steps, 1000).alias(k) for k in values)).collect()
    cuts = {k: sorted({x for row in quantiles for x in row[k] or []}) for k in values}
    named = {k: F.col(f"`{k}`") for k in values}
    rules: list[Rule] = []
    left = rows
    while len(rules) < MAX_RULES:
        rule: Rule = ()
        while len(rule) < MAX_CONDITIONS:
            grown = left.where(~F.col("prune") & _covers(rule, named))
            held = grown.agg(F.sum("bad"), F.sum(1 - F.col("bad"))).first()
            if not held[0] or not held[1]:
                break
            condition = _best_condition(grown, cuts, (held[0], held[1]))
            if condition is None:
                break
            rule += (condition,)
        if not rule:
            break
        shorter = [rule[:k] for k in range(1, len(rule) + 1)]
        held = left.where("prune").agg(*(
            F.coalesce(F.sum(F.when(_covers(r, named), c)), F.lit(0))
            for r in shorter for c in (F.col("bad"), 1 - F.col("bad")))).first()
        worth = [(held[2 * k], held[2 * k + 1]) for k in range(len(shorter))]
        good = [k for k, (bad, kept) in enumerate(worth)
                if bad + kept >= MIN_COVERED and bad >= MIN_PRECISION * (bad + kept)]
        if not good:
            break
        rule = shorter[max(good, key=lambda k: (worth[k][0] - worth[k][1], -k))]
        rules.append(rule)
        left = left.where(~_covers(rule, named))
    scratch.drop(rows)
    return rules


def judge(stats: Column, rules: list[Rule]) -> Column:
    """Whether a document is kept: it passes the base limits and no rule covers it."""
    return ~base_failed(stats) & first_match(rules, stats).isNull()


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge every document by rules learned from the labelled ones.

    ``docs`` has ``doc_id, text``; ``labels`` has ``doc_id, quality``. Returns one
    row per document: ``doc_id``, its statistics, ``base_failed``, ``kept`` and
    ``rule``, the number of the rule that rejects it. A null or blank text fails.
    Repeated rows are judged alike; a row without an id is judged but never
    learned from. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "quality-report")
    measured = scratch.save(with_statistics(docs.select("doc_id", "text")).select("doc_id", "stats"))
    rules = learn_rules(measured.join(labels.select("doc_id", "quality"), "doc_id"))
    stats = F.col("stats")
    return measured.select("doc_id", "stats.*", base_failed(stats).alias("base_failed"),
                           judge(stats, rules).alias("kept"), first_match(rules, stats).alias("rule"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns.

    Rules are learned from a bounded number of labelled documents, so the corpus
    is read once and never shuffled.
    """
    chosen = (labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LEARN_FROM))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rules = learn_rules(with_statistics(sample))
    whole = docs.select(F.struct("*").alias("whole"), "text")
    # A filter would be pushed down and compute the statistics once for every use in the rules.
    times = judge(F.col("stats"), rules).cast("int")
    return with_statistics(whole).select("whole", F.explode(F.array_repeat(F.lit(0), times)).alias("kept")).select("whole.*")
