"""Secret scan: credentials in documents, told from examples that everybody copies.

Patterns find candidates. A corpus-wide count of the distinct owners and
repositories of each candidate then separates the two cases: a key from a
tutorial occurs with many owners, a live one with its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onboardkit.llm.scratch import Scratch
from onboardkit.llm.spans import (
    Found, count_kind, find_spans, key_of, list_spans, matches, replace_spans)
from onboardkit.llm.workers import frugal

#: The last kind is reported only where the corpus shows it to be owner-specific.
KINDS = ["assign", "access", "hex", "token"]
BASE_KINDS = 3
#: Owners, and repositories, up to which a candidate looks live.
LIVE_OWNERS = 2
LIVE_REPOSITORIES = 2

_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")


def _looks_random(value: str) -> bool:
    """Has capitals, small letters and digits, and few repeated characters."""
    return (any(c.isdigit() for c in value) and any(c.isupper() for c in value)
            and any(c.islower() for c in value) and len(set(value)) * 2 > min(len(value), 40))


def find_secrets(text: str) -> list[Found]:
    """Candidates in a text. Those of the last kind don't overlap the others."""
    found = []
    for kind, spans in enumerate((
            matches(_ASSIGN, text, lambda m: m[1] if len(m[1]) >= 6 else None),
            matches(_ACCESS, text, lambda m: m[0]),
            matches(_HEX, text, lambda m: m[0]))):
        found += [(start, end, kind, key_of(value)) for start, end, value in spans]
    covered, at, reach = sorted(found), 0, 0
    for start, end, value in matches(_TOKEN, text, lambda m: m[0] if _looks_random(m[0]) else None):
        # Both lists are in order; reach is the largest end of what starts before the token's end.
        while at < len(covered) and covered[at][0] < end:
            reach, at = max(reach, covered[at][1]), at + 1
        if reach <= start:
            found.append((start, end, BASE_KINDS, key_of(value)))
    return found


def _judged(found: DataFrame) -> DataFrame:
    """Per row with candidates: ``spans`` in order, each with whether it looks live."""
    alone = F.concat(F.lit("?"), F.col("row").cast("string"))
    each = found.select("row", F.coalesce("owner", alone).alias("owner"),
                        F.coalesce("repository", alone).alias("repository"), F.inline("found"))
    spread = each.groupBy("key").agg(F.count_distinct("owner").alias("owners"),
                                     F.count_distinct("repository").alias("repositories"))
    live = (F.col("owners") <= LIVE_OWNERS) & (F.col("repositories") <= LIVE_REPOSITORIES)
    judged = each.join(spread, "key").withColumn("live", live).where((F.col("kind") < BASE_KINDS) | F.col("live"))
    return judged.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "kind", "end", "live"))).alias("spans"))


def _with_source(docs: DataFrame, owner_col: str, repository_col: str, *more: str) -> DataFrame:
    return docs.select("doc_id", "text", F.col(owner_col).cast("string").alias("owner"),
                       F.col(repository_col).cast("string").alias("repository"), *more)


def scan_secrets(docs: DataFrame, owner_col: str = "source", repository_col: str = "source") -> DataFrame:
    """Find secrets in every document.

    Returns one row per input row: ``doc_id``; ``n_assign, n_access, n_hex``,
    counts of the pattern kinds; ``base_sha256``, the digest of their listing;
    ``spans``, the listing ``kind:start:end`` of these and of the random-looking
    tokens that belong to few owners; ``n_live``, spans that look like live
    credentials. A null or blank text has none. Repeated rows count as one owner;
    each row without an owner or repository counts as one of its own.
    Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "secret-scan")
    found = scratch.save(find_spans(_with_source(docs, owner_col, repository_col), find_secrets, KINDS, BASE_KINDS))
    spans = F.coalesce("spans", F.expr("cast(array() as array<struct<start: int, kind: int, end: int, live: boolean>>)"))
    return found.join(_judged(found), "row", "left").select(
        "doc_id", *(count_kind("found", k).alias(f"n_{name}") for k, name in enumerate(KINDS[:BASE_KINDS])),
        "base_sha256", list_spans(spans, KINDS).alias("spans"),
        F.size(F.filter(spans, lambda s: s["live"])).cast("long").alias("n_live"))


def redact_live(docs: DataFrame, owner_col: str = "source", repository_col: str = "source") -> DataFrame:
    """Put a mark in place of every credential that looks live; all columns stay.

    Only documents with candidates are stored and joined; the others pass through.
    """
    @F.pandas_udf("boolean")
    @frugal
    def suspect(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([bool(text) and bool(find_secrets(text)) for text in texts], dtype=bool)

    scratch = Scratch(docs.sparkSession, "secret-redaction")
    columns = docs.columns
    hits = docs.where(suspect("text")).select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("whole"))
    hits = hits.select("whole", F.col("whole.doc_id").alias("doc_id"), F.col("whole.text").alias("text"),
                       F.col("whole")[owner_col].alias("_owner"), F.col("whole")[repository_col].alias("_repository"))
    found = scratch.save(find_spans(_with_source(hits, "_owner", "_repository", "whole"),
                                    find_secrets, KINDS, BASE_KINDS))
    live = F.filter("spans", lambda s: s["live"])
    clean = replace_spans(KINDS)(F.col("whole.text"), live)
    redacted = (found.select("row", "whole").join(_judged(found), "row", "left")
                .select("whole.*", clean.alias("_clean"))
                .select(*(F.col("_clean").alias(c) if c == "text" else F.col(f"`{c}`") for c in columns)))
    return docs.where(~suspect("text")).unionByName(redacted)
