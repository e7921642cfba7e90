"""Byte-level BPE: texts to token ids and token ids back to bytes.

The ``tiktoken`` library does the work, with the ranks of a local file. It runs a
split pattern over a text and merges bytes within each match, never across two.
Long texts are cut before that, at places where every match ends whatever stands
around it, so the ids are those of the whole text while memory stays small.

Tokens stand for bytes, and a character can lie in two of them. Decoding therefore
gives bytes; only all tokens of a text together are sure to be valid UTF-8.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onboardkit.llm.textscan import SLICE_BYTES
from onboardkit.llm.workers import frugal

#: How the vocabulary's tokenizer splits texts: endings, letters, digits, marks, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters after which a long text is cut at the next safe place.
PIECE_CHARS = 100_000
#: White space at least this long is handed over as one match; the pattern would backtrack over it.
LONG_GAP = 10_000

#: The characters that ``\s`` means in the split pattern.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: No match of the split pattern goes on from one of these into white space.
_BEFORE_SPACE = re.compile(f"[^{_SPACE}](?=[{_SPACE}])")
_GAP = re.compile(f"[{_SPACE}]{{{LONG_GAP},}}")


def cut_long(text: str, piece_chars: int = PIECE_CHARS, boundary: re.Pattern = _BEFORE_SPACE) -> Iterator[str]:
    """Cut a text after matches of ``boundary`` that lie at least ``piece_chars`` apart."""
    start = 0
    while len(text) - start > piece_chars and (found := boundary.search(text, start + piece_chars - 1)):
        yield text[start:found.end()]
        start = found.end()
    yield text[start:]


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token bytes from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairCodec:
    """Encodes texts and decodes ids with the ranks of one file."""

    def __init__(self, ranks_path: str, split_pattern: str = SPLIT_PATTERN):
        import tiktoken
        ranks = read_ranks(ranks_path)
        self._split = tiktoken.Encoding("split", pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={})
        self._whole = tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The text's ids. Strings that stand for special tokens are ordinary text."""
        if len(text) <= LONG_GAP:
            return self._split.encode_to_numpy(text, disallowed_special=())
        found, start = [], 0
        for gap in _GAP.finditer(text):
            # The last character of a gap belongs to what follows, if anything does.
            end = gap.end() - (gap.end() < len(text))
            found += [self._split.encode_to_numpy(piece, disallowed_special=())
                      for piece in cut_long(text[start:gap.start()])]
            found.append(self._whole.encode_to_numpy(text[gap.start():end], disallowed_special=()))
            start = end
        found += [self._split.encode_to_numpy(piece, disallowed_special=()) for piece in cut_long(text[start:])]
        return np.concatenate(found)

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for; an id without a token is an error."""
        return self._split.decode_bytes(ids)


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut rows into runs whose sizes add up to about ``limit``; a larger row is a run of its own."""
    ends, low = np.cumsum(sizes), 0
    while low < len(sizes):
        before = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield low, high
        low = high


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
           split_pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every text.

    ``ranks_path`` is a file that every executor can read. Returns one row per
    input row: ``doc_id`` (the id column's value, of its type) and ``ids``, an array
    of ints. A null or empty text has an empty array. Repeated rows and null ids
    are encoded like any other. Other columns are ignored.
    """
    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(ranks_path, split_pattern)
        for batch in batches:
            texts = batch["text"].fill_null("")
            for low, high in batch_slices(pa.compute.binary_length(texts).to_numpy(), SLICE_BYTES):
                found = [codec.encode(text) for text in texts[low:high].to_pylist()]
                bounds = np.concatenate([[0], np.cumsum([len(ids) for ids in found])]).astype(np.int32)
                ids = pa.ListArray.from_arrays(bounds, np.concatenate(found).astype(np.int32))
                yield pa.RecordBatch.from_arrays([batch["doc_id"][low:high], ids], ["doc_id", "ids"])

    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(tokens: DataFrame, ranks_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The bytes that arrays of token ids stand for.

    Returns one row per input row: ``doc_id, ids`` and ``data`` (binary). A null or
    empty array gives no bytes; an id that the file lacks fails the job. Other
    columns are ignored.
    """
    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(ranks_path)
        for batch in batches:
            sizes = pa.compute.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for low, high in batch_slices(sizes, SLICE_BYTES // 4):
                part = batch.slice(low, high - low)
                data = [codec.decode(ids or []) for ids in part["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], pa.array(data, pa.binary())],
                                                 ["doc_id", "ids", "data"])

    tokens = tokens.select(F.col(id_col).alias("doc_id"), F.col(ids_col).alias("ids"))
    return tokens.mapInArrow(
        run, f"doc_id {tokens.schema['doc_id'].dataType.simpleString()}, ids array<int>, data binary")
