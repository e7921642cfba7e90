"""Finding, listing and replacing marked passages of texts."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from onboardkit.llm.workers import frugal

#: start and end in code points (end exclusive), place of the kind in its list, and a
#: hash of what was found, equal wherever the same thing occurs. A span that only
#: matters because of another one also has that one's hash and a hash of its surroundings.
Found = tuple[int, int, int, int] | tuple[int, int, int, int, int, int]
_FIELDS = ("start", "end", "kind", "key", "near", "context")

_FOUND = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32()), ("key", pa.int64()),
                            ("near", pa.int64()), ("context", pa.int64())]))


def key_of(value: str) -> int:
    """A 64-bit key for a value, the same in every process."""
    return int.from_bytes(hashlib.blake2b(value.encode("utf-8", "replace"), digest_size=8).digest(),
                          "little", signed=True)


def matches(pattern: re.Pattern, text: str, accept: Callable[[re.Match], str | None]) -> Iterator[tuple[int, int, str]]:
    """Matches that ``accept`` names a value for; what the others cover is not searched again."""
    for match in pattern.finditer(text):
        value = accept(match)
        if value is not None:
            yield match.start(), match.end(), value


def listing(found: list[Found], kinds: list[str]) -> str:
    """``kind:start:end`` of each, by start and then by kind."""
    return ",".join(f"{kinds[k]}:{start}:{end}" for start, k, end in sorted((f[0], f[2], f[1]) for f in found))


def find_spans(docs: DataFrame, find: Callable[[str], list[Found]], kinds: list[str], base_kinds: int) -> DataFrame:
    """One row per document with the spans that ``find`` returns for its text.

    ``docs`` has ``doc_id, text`` and others, which stay, but for ``text``. Adds
    ``row`` (a number for the row), ``found`` (the spans) and ``base_sha256``, the
    digest of the listing of the spans of the first ``base_kinds`` kinds. The
    result is to be stored before its row numbers are joined.
    """
    kept = [name for name in docs.columns if name != "text"]
    nothing = hashlib.sha256(b"").hexdigest()

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            found = [find(text) if text else [] for text in batch["text"].to_pylist()]
            digests = [hashlib.sha256(listing([f for f in spans if f[2] < base_kinds], kinds).encode()).hexdigest()
                       if spans else nothing for spans in found]
            lists = pa.array([[dict(zip(_FIELDS, f, strict=False)) for f in spans]
                              for spans in found], _FOUND)
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in kept), pa.array(np.arange(row, row + len(found))), lists, pa.array(digests)],
                [*kept, "row", "found", "base_sha256"])
            row += len(found)

    added = T.StructType.fromDDL("row long, found array<struct<start: int, end: int, kind: int, "
                                 "key: long, near: long, context: long>>, base_sha256 string")
    return docs.mapInArrow(run, T.StructType([*(docs.schema[name] for name in kept), *added]))


def count_kind(found: str, kind: int) -> Column:
    """How many spans of a kind a ``found`` column has."""
    return F.size(F.filter(found, lambda f: f["kind"] == kind)).cast("long")


def list_spans(spans: Column, kinds: list[str]) -> Column:
    """The listing of an array of spans with ``start, kind, end``, already in order."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def replace_spans(kinds: list[str]) -> Callable[..., Column]:
    """A function of (text, spans) that puts ``[KIND]`` in place of each span.

    Of spans that overlap, the first one's mark stands for all that they cover.
    """
    marks = [f"[{kind.upper()}]" for kind in kinds]

    @F.pandas_udf("string")
    def replace(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, spans, strict=True):
            parts, at = [], 0
            for span in found if found is not None else ():
                if span["start"] >= at:
                    parts += [text[at:span["start"]], marks[span["kind"]]]
                at = max(at, span["end"])
            out.append(text if not parts else "".join(parts) + text[at:])
        return pd.Series(out, dtype=object)

    return replace
