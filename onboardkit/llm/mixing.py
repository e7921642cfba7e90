"""Mixing a corpus to target weights when documents belong to domains only in part.

A classifier learned from labelled documents gives each document a probability
for every domain. Document rates (how often a document is to occur) are then
fitted by projected-gradient least squares, so that the expected tokens of each
domain reach their targets while no rate is negative. Every step of the fit reads
one sum per domain from the cluster and gives a correction per domain; a
document's rate follows from its probabilities and the corrections so far, so
no per-document state is kept between the steps.

Everything runs as built-in expressions and aggregates.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onboardkit.llm.scratch import Scratch

log = logging.getLogger(__name__)

#: Labelled documents to learn from: more are thinned out by hash to about this number.
LEARN_FROM = 10_000
#: Words that stand for each domain.
DOMAIN_WORDS = 60
#: Share of the labelled documents in which such a word occurs, at least.
MIN_SHARE = 0.01
MAX_STEPS = 30
#: Largest difference from a target, as a share of all tokens, at which the fit ends.
TOLERANCE = 0.0005

_SPACE = "[\\x20\\x09-\\x0D]+"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), _SPACE), lambda w: w != "")


@dataclass(frozen=True)
class DomainModel:
    """Words that stand for each domain, and how often documents of each domain use them."""

    domains: list[str]
    words: list[list[str]]
    prior: list[float]
    #: log_rate[d][k]: log share of words of domain k's list in documents of domain d.
    log_rate: list[list[float]]


def _listed(words: str | Column, chosen: list[str]) -> Column:
    """The words of an array that are among the chosen ones."""
    return F.filter(words, lambda w: w.isin(chosen))


def _count_words(rows: DataFrame, lists: list[list[str]]) -> DataFrame:
    """Add ``_tokens`` and, for each list of words, how many of a text's words are in it."""
    keep = [F.col(f"`{c}`") for c in rows.columns]
    listed = [w for words in lists for w in words]
    split = rows.select(*keep, _words(F.col("text")).alias("_words"))
    found = split.select(*keep, F.size("_words").cast("long").alias("_tokens"),
                         _listed("_words", listed).alias("_found"))
    return found.select(*keep, "_tokens", *(
        F.size(_listed("_found", words)).cast("double").alias(f"_in{k}")
        for k, words in enumerate(lists)))


def learn_domains(labelled: DataFrame) -> DomainModel:
    """Learn to tell domains apart from documents with ``doc_id, text, domain``.

    Rows without a domain are left out. With no labelled document there are no domains.
    """
    labelled = labelled.where("domain is not null").select("doc_id", "text", F.col("domain").cast("string"))
    share = min(1.0, LEARN_FROM / max(labelled.count(), 1))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < share * (1 << 20))
    sizes = {r["domain"]: r["count"] for r in sample.groupBy("domain").count().collect()}
    domains, held = sorted(sizes), sum(sizes.values())
    counts = (sample.select("domain", F.explode(F.array_distinct(_words(F.col("text")))).alias("word"))
              .groupBy("word", "domain").agg(F.count("*").alias("n"))
              .groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("domain", "n"))).alias("by"),
                                   F.sum("n").alias("all"))
              .where(F.col("all") >= MIN_SHARE * held).collect())

    def lift(row, domain: str) -> float:
        own = row["by"].get(domain, 0)
        return own / sizes[domain] - (row["all"] - own) / max(held - sizes[domain], 1)

    lists = [[r["word"] for r in sorted(counts, key=lambda r, d=d: (-lift(r, d), r["word"]))[:DOMAIN_WORDS]
              if lift(r, d) > 0] for d in domains]
    used = {r["domain"]: r for r in _count_words(sample, lists).groupBy("domain").agg(
        F.sum("_tokens").alias("tokens"), *(F.sum(f"_in{k}").alias(f"in{k}") for k in range(len(domains)))).collect()}
    rates = [[math.log((used[d][f"in{k}"] + 1) / (used[d]["tokens"] + len(domains) + 1)) for k in range(len(domains))]
             for d in domains]
    return DomainModel(domains, lists, [sizes[d] / held for d in domains], rates)


def with_memberships(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Add ``_tokens`` and a probability per domain, ``_p0``, ``_p1`` and so on.

    The evidence of a document's words is divided by the root of their number,
    since words of a text aren't independent. Without evidence, the probabilities
    are the domains' shares among the labelled documents.
    """
    keep = [F.col(f"`{c}`") for c in docs.columns]
    counted = _count_words(docs, model.words)
    n = range(len(model.domains))
    total = sum((F.col(f"_in{k}") for k in n), F.lit(0.0))
    scores = [F.lit(math.log(model.prior[d])) + sum(
        (F.col(f"_in{k}") * model.log_rate[d][k] for k in n), F.lit(0.0)) / F.sqrt(total + 1) for d in n]
    scored = counted.select(*keep, "_tokens", F.array(*scores).alias("_scores"))
    scored = scored.select(*keep, "_tokens", F.transform(
        "_scores", lambda s: F.exp(s - F.array_max("_scores"))).alias("_odds"))
    total = F.aggregate("_odds", F.lit(0.0), lambda a, b: a + b)
    return scored.select(*keep, "_tokens", total.alias("_total"), "_odds").select(
        *keep, "_tokens", *((F.col("_odds")[k] / F.col("_total")).alias(f"_p{k}") for k in n))


def rate_after(steps: list[list[float]]) -> Column:
    """A document's rate after the given corrections; it starts at 1 and never falls below 0."""
    rate = F.lit(1.0)
    for step in steps:
        rate = F.greatest(F.lit(0.0), rate - sum((F.col(f"_p{k}") * c for k, c in enumerate(step)), F.lit(0.0)))
    return rate


def fit_rates(members: DataFrame, domains: list[str], targets: dict[str, float]) -> list[list[float]]:
    """Corrections that bring the expected tokens of each domain to its target.

    ``members`` has ``_tokens`` and the probabilities. ``targets`` are weights of
    domains, of which only the proportions count; the total number of tokens stays
    as it is. A domain without a weight keeps its share, and those with one divide the
    rest; a weight of 0 takes a domain out. One without documents is left out. If the
    steps end before the targets are reached, what remains is logged.
    """
    n = range(len(domains))

    def totals(steps: list[list[float]]) -> list[float]:
        rate = rate_after(steps)
        row = members.agg(*(F.sum(F.col("_tokens") * F.col(f"_p{k}") * rate) for k in n)).first()
        return [float(x or 0) for x in row] if domains else []

    if not domains:
        return []
    held = totals([])
    weight = [max(0.0, targets.get(d, 0.0)) * (h > 0) for d, h in zip(domains, held, strict=True)]
    if not sum(weight):
        return []
    shared = sum(h for d, h in zip(domains, held, strict=True) if d in targets)
    goal = [w / sum(weight) * shared if d in targets else h for d, w, h in zip(domains, weight, held, strict=True)]
    steps: list[list[float]] = []
    now = held
    while len(steps) < MAX_STEPS and max(abs(a - b) for a, b in zip(now, goal, strict=True)) > TOLERANCE * sum(held):
        # A domain's own tokens bound the curvature along it, so a full step never overshoots.
        steps.append([(a - b) / h if h else 0.0 for a, b, h in zip(now, goal, held, strict=True)])
        now = totals(steps)
    left = max(abs(a - b) for a, b in zip(now, goal, strict=True)) / max(sum(held), 1)
    if left > TOLERANCE:
        log.warning("after %d steps a domain is still %.2f%% of all tokens away from its target", len(steps), 100 * left)
    return steps


def _draw() -> Column:
    """A number from 0 to 1 for a document, the same for equal rows in every run."""
    return F.pmod(F.xxhash64("doc_id", "text", F.lit("mix")), F.lit(1 << 30)) / float(1 << 30)


def _copies(rate: str, draw: str) -> Column:
    """Whole copies whose expected number is the rate."""
    return (F.floor(rate) + (F.col(draw) < F.col(rate) - F.floor(rate)).cast("long")).cast("int")


def _fit(docs: DataFrame, targets: dict[str, float]) -> tuple[DataFrame, DomainModel, list[list[float]]]:
    """Stored memberships of ``doc_id, text, domain`` rows, the model and the fitted corrections."""
    model = learn_domains(docs)
    scratch = Scratch(docs.sparkSession, "mixing")
    members = scratch.save(with_memberships(docs.select("doc_id", "text", _draw().alias("_draw")), model).drop("text"))
    return members, model, fit_rates(members, model.domains, targets)


def document_rates(docs: DataFrame, targets: dict[str, float], domain_col: str = "lang") -> DataFrame:
    """How often each document is to occur in the mix.

    Returns one row per input row: ``doc_id, n_tokens`` (words), ``memberships``
    (probability of each domain), ``rate`` (at least 0) and ``copies`` (a whole
    number whose expectation is the rate). The domain column may be null in part;
    if it always is, every rate is 1. A null or blank text has no tokens. Repeated
    rows get the same rate. Other columns are ignored.
    """
    members, model, steps = _fit(docs.select("doc_id", "text", F.col(domain_col).alias("domain")), targets)
    pairs = [x for k, d in enumerate(model.domains) for x in (F.lit(d), F.col(f"_p{k}"))]
    memberships = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,double>")
    return members.withColumn("rate", rate_after(steps)).select(
        "doc_id", F.col("_tokens").alias("n_tokens"), memberships.alias("memberships"),
        "rate", _copies("rate", "_draw").alias("copies"))


def mix(docs: DataFrame, targets: dict[str, float], domain_col: str = "lang") -> DataFrame:
    """The mixed corpus: every document as often as its rate says, with all its columns."""
    _, model, steps = _fit(docs.select("doc_id", "text", F.col(domain_col).alias("domain")), targets)
    whole = docs.select(F.struct("*").alias("whole"), "text", _draw().alias("_draw"))
    rated = with_memberships(whole, model).select("whole", "_draw", rate_after(steps).alias("_rate"))
    # No filter on the number of copies: it would be pushed down and compute the memberships again.
    times = F.array_repeat(F.lit(0), _copies("_rate", "_draw"))
    return rated.select("whole", F.explode(times).alias("copy")).select("whole.*")
