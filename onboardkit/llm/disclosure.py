"""Personal data in documents, and the words that give it away.

Patterns find addresses and numbers: the protected entities. A name or place in
the same text can reveal one just as well. How much a word reveals is measured over
the whole texts of the corpus, copies counted once: the pointwise mutual information
of word and entity, as a share of the entity's own information content. It is 1 for
a word that never occurs without the entity and near 0 for an everyday word. Words
above a threshold are marked wherever they stand, in texts without the entity too.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onboardkit.llm.keyfilter import key_filter, may_contain
from onboardkit.llm.scratch import Scratch
from onboardkit.llm.spans import Found, count_kind, find_spans, key_of, list_spans, matches, replace_spans
from onboardkit.llm.textscan import ALPHANUMERIC, Words, mix, scan_words
from onboardkit.llm.workers import frugal

KINDS = ["email", "ip", "card", "phone", "term"]
BASE_KINDS = 4
#: Least length of a word that may give an entity away.
MIN_LETTERS = 4
#: Characters on each side of an entity that tell whether two texts repeat one passage.
CONTEXT_CHARS = 40
#: Word and entity pairs that a task holds at once.
PAIRS_AT_ONCE = 1 << 20
#: Share of an entity's information that a word may reveal.
MAX_DISCLOSURE = 0.8
#: Words that meet an entity as often with this probability by mere chance are no evidence.
MAX_CHANCE = 0.01

_AT = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: A match never starts inside a run of digits, which the look-behind says outright.
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _emails(text: str) -> list[tuple[int, int, str]]:
    """Addresses, each found from its @ backwards, so that long words cost nothing."""
    found, last = [], 0
    for match in _AT.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            found.append((start, match.end(), text[start:match.end()].lower()))
            last = match.end()
    return found


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def _card(match: re.Match) -> str | None:
    digits = re.sub("[^0-9]", "", match[0])
    return digits if 12 <= len(digits) <= 19 and passes_luhn(digits) else None


def _phone(match: re.Match) -> str | None:
    digits = re.sub("[^0-9]", "", match[0])
    return digits if 9 <= len(digits) <= 15 else None


def _ip(match: re.Match) -> str | None:
    parts = [part.lstrip("0") or "0" for part in match.groups()]
    return ".".join(parts) if all(len(part) <= 3 and int(part) <= 255 for part in parts) else None


def find_personal(text: str) -> list[Found]:
    """Entities in a text."""
    found = []
    for kind, spans in enumerate((_emails(text), matches(_IP, text, _ip), matches(_CARD, text, _card),
                                  matches(_PHONE, text, _phone))):
        found += [(start, end, kind, key_of(f"{KINDS[kind]}:{value}")) for start, end, value in spans]
    return found


def _without(text: str, found: list[Found]) -> str:
    """The text with blanks for its entities, so that no word is part of one."""
    parts, at = [], 0
    for start, end, *_ in sorted(found):
        if end > at:
            parts += [text[at:max(at, start)], " " * (end - max(at, start))]
            at = end
    return "".join(parts) + text[at:]


def _may_reveal(words: Words) -> np.ndarray:
    """Which words are long enough and not just digits."""
    letters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    digits = np.concatenate([[0], np.cumsum((words.data >= 0x30) & (words.data <= 0x39))])
    return ((letters[words.end] - letters[words.start] >= MIN_LETTERS)
            & (digits[words.end] - digits[words.start] < words.end - words.start))


def _texts_with_entities(docs: DataFrame) -> DataFrame:
    """Different texts with entities: ``copy`` (hash of the text), ``rest`` (it without them), ``near, context``.

    ``near`` lists the entities' keys and ``context`` a hash of what surrounds each.
    """
    @frugal
    def run(batches):
        for batch in batches:
            rows = []
            for text, copy in zip(batch["text"].to_pylist(), batch["copy"].to_pylist(), strict=True):
                found = find_personal(text) if text else []
                if found:
                    around = {f[3]: key_of(text[max(0, f[0] - CONTEXT_CHARS):f[1] + CONTEXT_CHARS]) for f in found}
                    rows.append((copy, _without(text, found), list(around), list(around.values())))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (
                    pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())), strict=True)],
                ["copy", "rest", "near", "context"])

    return docs.select("text", F.xxhash64("text").alias("copy")).mapInArrow(
        run, "copy long, rest string, near array<long>, context array<long>").dropDuplicates(["copy"])


def _meetings(texts: DataFrame, entities: DataFrame) -> DataFrame:
    """Words and entities that share texts: ``near, term, together`` (in how many texts).

    They must meet in different surroundings, so a passage that many texts repeat is no evidence.
    """
    wanted = texts.sparkSession.sparkContext.broadcast(key_filter(entities, "near"))

    @frugal
    def run(batches):
        for batch in batches:
            entities = list(zip(batch["near"].to_pylist(), batch["context"].to_pylist(), strict=True))
            for words in scan_words(batch["rest"], ALPHANUMERIC):
                fit = _may_reveal(words)
                beside = np.pad(words.hash, 1)
                beside = mix(beside[:-2]) + beside[2:]
                for k in range(len(words)):
                    near, context = (np.array(x, np.int64).view(np.uint64) for x in entities[words.row + k])
                    known = may_contain(wanted.value, near)
                    near, context = near[known], context[known]
                    own = slice(words.first[k], words.first[k + 1])
                    terms, first = np.unique(words.hash[own][fit[own]], return_index=True)
                    around = beside[own][fit[own]][first]
                    step = max(1, PAIRS_AT_ONCE // max(1, len(terms)))
                    for at in range(0, len(near) if len(terms) else 0, step):
                        some = slice(at, at + step)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(x.view(np.int64)) for x in (
                                np.repeat(near[some], len(terms)), np.tile(terms, len(near[some])),
                                mix(context[some, None] + around[None]).ravel())], ["near", "term", "context"])

    return (texts.select("rest", "near", "context").mapInArrow(run, "near long, term long, context long")
            .groupBy("near", "term").agg(F.count("*").alias("together"), F.min("context").alias("low"),
                                         F.max("context").alias("high"))
            .where("low < high").select("near", "term", "together"))


def _documents_with(docs: DataFrame, terms: DataFrame, copied: DataFrame) -> DataFrame:
    """In how many different texts each term occurs: ``term, documents``."""
    context = docs.sparkSession.sparkContext
    wanted, repeated = context.broadcast(key_filter(terms, "term")), context.broadcast(key_filter(copied, "copy"))

    @frugal
    def run(batches):
        for batch in batches:
            copies = batch["copy"].to_numpy().view(np.uint64)
            copies = np.where(may_contain(repeated.value, copies), copies, np.uint64(0)).view(np.int64)
            for words in scan_words(batch["text"], ALPHANUMERIC):
                hit = may_contain(wanted.value, words.hash)
                both = np.unique(np.stack([words.hash[hit].view(np.int64), words.text_of_word()[hit]]), axis=1)
                copy = copies[words.row + both[1]]
                once = copy == 0
                terms, counts = np.unique(both[0][once], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([terms, both[0][~once]])),
                     pa.array(np.concatenate([np.zeros(len(terms), np.int64), copy[~once]])),
                     pa.array(np.concatenate([counts, np.ones((~once).sum(), np.int64)]))], ["term", "copy", "documents"])

    counted = (docs.select("text", F.xxhash64("text").alias("copy")).mapInArrow(run, "term long, copy long, documents long")
               .groupBy("term", "copy").agg(F.sum("documents").alias("documents"))
               .groupBy("term").agg(F.sum(F.when(F.col("copy") == 0, F.col("documents")).otherwise(1)).alias("documents")))
    return terms.join(counted, "term")


def revealing_terms(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Stored hashes of the words that reveal an entity: ``key``."""
    copies = scratch.save(docs.groupBy(F.xxhash64("text").alias("copy")).agg(F.count("*").alias("held")))
    texts = scratch.save(_texts_with_entities(docs))
    entities = scratch.save(texts.select(F.explode("near").alias("near")).groupBy("near")
                            .agg(F.count("*").alias("with_entity")).where("with_entity > 1"))
    pairs = scratch.save(_meetings(texts, entities))
    held = _documents_with(docs, pairs.select("term").distinct(), copies.where("held > 1"))
    total = F.lit(float(copies.count()))
    information = F.log(total / F.col("with_entity"))
    shared = F.log(F.col("together") * total / (F.col("with_entity") * F.col("documents")))
    return scratch.save(pairs.join(held, "term").join(entities, "near")
                        .where(shared >= information * MAX_DISCLOSURE)
                        # Chernoff's bound on the chance of so many meetings.
                        .where(F.col("together") * (shared - 1) >= -math.log(MAX_CHANCE)).select(F.col("term").alias("key")).distinct())


def _found(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Entities of every document, and words that may be among the revealing ones."""
    wanted = docs.sparkSession.sparkContext.broadcast(key_filter(terms, "key"))

    def find(text: str) -> list[Found]:
        found = find_personal(text)
        for words in scan_words(pa.array([_without(text, found)]), ALPHANUMERIC):
            hit = np.flatnonzero(may_contain(wanted.value, words.hash) & _may_reveal(words))
            if len(hit):
                points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
                found += [(start, end, BASE_KINDS, key) for start, end, key in zip(
                    points[words.start[hit]].tolist(), points[words.end[hit]].tolist(),
                    words.hash[hit].view(np.int64).tolist(), strict=True)]
        return found

    return find_spans(docs, find, KINDS, BASE_KINDS)


def _marked(found: DataFrame, terms: DataFrame) -> DataFrame:
    """Per row with personal data: ``spans`` in order, revealing words included."""
    each = found.select("row", F.inline("found")).select("row", "start", "kind", "end", "key")
    spans = each.where(F.col("kind") < BASE_KINDS).drop("key").union(
        each.where(F.col("kind") == BASE_KINDS).join(terms, "key", "left_semi").drop("key"))
    return spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))


def scan_personal(docs: DataFrame) -> DataFrame:
    """Find personal data in every document.

    Returns one row per input row: ``doc_id``; ``n_email, n_ip, n_card, n_phone``;
    ``base_sha256``, the digest of their listing; ``spans``, the listing
    ``kind:start:end`` of these and of the words that reveal one, wherever they stand.
    A null or blank text has none. Repeated rows are documents of their own, but
    equal texts count once as evidence. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "disclosure")
    docs = docs.select("doc_id", "text")
    terms = revealing_terms(docs, scratch)
    found = scratch.save(_found(docs, terms))
    none = F.expr("cast(array() as array<struct<start: int, kind: int, end: int>>)")
    return found.join(_marked(found, terms), "row", "left").select(
        "doc_id", *(count_kind("found", k).alias(f"n_{name}") for k, name in enumerate(KINDS[:BASE_KINDS])),
        "base_sha256", list_spans(F.coalesce("spans", none), KINDS).alias("spans"))


def sanitise(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with each address, number and revealing word generalised to its kind."""
    scratch = Scratch(docs.sparkSession, "sanitising")
    whole = docs.select("doc_id", "text", F.col("text").alias("original"))
    terms = revealing_terms(docs, scratch)
    found = scratch.save(_found(whole, terms))
    marked = found.select("doc_id", "row", "original").join(_marked(found, terms), "row", "left")
    return marked.select("doc_id", replace_spans(KINDS)(F.col("original"), F.col("spans")).alias("text"))
