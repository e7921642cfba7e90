"""Packing tokenised documents into training sequences of a fixed length.

A document's token ids end with a separator id. A document longer than a
sequence is first cut into full windows, which are sequences of their own; what
remains of it is packed with the others, longest first, each into the open
sequence with the least room that still holds it (best fit decreasing).

Every task packs the documents it reads, a bounded pool at a time, so nothing
is shuffled and no task holds more than a pool. A pool of thousands of
documents leaves little padding; more would hardly leave less.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onboardkit.llm.textscan import SMALL_SLICE_BYTES, Words, scan_words
from onboardkit.llm.workers import frugal

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 1
#: Tokens after which a pool is packed and written out (4 MB).
POOL_TOKENS = 1_000_000
#: Distinct words whose ids a task remembers; about 25 MB; beyond that it starts anew.
REMEMBERED_WORDS = 400_000
#: Words that are given to the tokenizer together; its answers take far more room than the ids.
ENCODE_AT_ONCE = 2_000

#: Marks that the tokenizer splits from letters whatever stands beside them.
#: The apostrophe is not among them: it can begin an ending such as 's.
_MARKS = string.punctuation.replace("'", "")


class TokenTable:
    """Token ids by 64-bit key, in flat arrays: tens of bytes an entry, not hundreds."""

    def __init__(self):
        self._keys = np.zeros(0, np.uint64)
        self._rows = np.zeros(0, np.int64)
        self._start = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def __len__(self) -> int:
        return len(self._keys)

    def lacks(self, keys: np.ndarray) -> np.ndarray:
        """Which of the keys are not in the table."""
        if not len(self):
            return np.ones(len(keys), bool)
        return self._keys[np.minimum(np.searchsorted(self._keys, keys), len(self) - 1)] != keys

    def add(self, keys: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        """Add new keys, in ascending order; ``ids`` are those of all keys in a row."""
        at = np.searchsorted(self._keys, keys)
        self._rows = np.insert(self._rows, at, np.arange(len(self), len(self) + len(keys)))
        self._keys = np.insert(self._keys, at, keys)
        self._start = np.concatenate([self._start, self._start[-1] + np.cumsum(counts)])
        self._ids = np.concatenate([self._ids, ids])

    def ids_of(self, keys: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``keys[order]`` in a row, with bounds per entry. All keys are in the table."""
        row = self._rows[np.searchsorted(self._keys, keys)]
        start, count = self._start[row], self._start[row + 1] - self._start[row]
        count = count[order]
        bounds = np.concatenate([[0], np.cumsum(count)])
        return self._ids[np.arange(bounds[-1]) + np.repeat(start[order] - bounds[:-1], count)], bounds


class WordTokenizer:
    """Token ids of texts, word by word.

    It serves tokenizers that drop white space and never join words across it.
    A corpus repeats its words, so each distinct word is tokenised once and its
    ids are looked up after that.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._words, self._parts = TokenTable(), TokenTable()
        ending = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        tokens = map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size()))
        self._word_ends = np.array([bool(ending) and (token or "").endswith(ending) for token in tokens])

    def _split(self, word: str) -> list[str]:
        """The word's letters and the marks after them, if it is made of these alone.

        Only ASCII is put in lower case here; the tokenizer has its own way with other letters.
        """
        letters = word.rstrip(_MARKS)
        if letters.isalpha() and len(letters) < len(word):
            return [letters.lower() if letters.isascii() else letters, word[len(letters):]]
        return [word.lower() if word.isascii() and word.isalpha() else word]

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def _encode_letters(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of plain letters, as one text; each has one token that ends a word, its last."""
        if not self._word_ends.any():
            return self._encode_each(texts)
        ids = np.array(self._tokenizer.encode(" ".join(texts), add_special_tokens=False).ids, np.int64)
        return ids.astype(np.uint32), np.diff(np.flatnonzero(self._word_ends[ids]), prepend=-1)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        split = [self._split(word) for word in words]
        parts = [part for found in split for part in found]
        hashes = np.fromiter(map(hash, parts), np.int64, len(parts)).view(np.uint64)
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        new = np.flatnonzero(self._parts.lacks(distinct))
        for k in range(0, len(new), ENCODE_AT_ONCE):
            some = new[k:k + ENCODE_AT_ONCE]
            texts = [parts[i] for i in first[some].tolist()]
            plain = np.fromiter((text.isascii() and text.isalpha() for text in texts), bool, len(texts))
            for kind, encode in ((plain, self._encode_letters), (~plain, self._encode_each)):
                self._parts.add(distinct[some[kind]], *encode([texts[i] for i in np.flatnonzero(kind).tolist()]))
        ids, bounds = self._parts.ids_of(distinct, inverse)
        ends = np.cumsum(np.fromiter(map(len, split), np.int64, len(split)))
        self._words.add(keys, ids, np.diff(bounds[ends], prepend=0))

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice, with bounds per text."""
        if len(self._words) > REMEMBERED_WORDS:
            self._words, self._parts = TokenTable(), TokenTable()
        distinct, first, inverse = np.unique(words.hash, return_index=True, return_inverse=True)
        new = self._words.lacks(distinct)
        if new.any():
            data = words.data.tobytes()
            at = first[new]
            self._learn(distinct[new], [data[i:j].decode() for i, j in zip(
                words.start[at].tolist(), words.end[at].tolist(), strict=True)])
        ids, bounds = self._words.ids_of(distinct, inverse)
        return ids, bounds[words.first]


class OpenWindows:
    """Sequences with room left, in a segment tree indexed by how much room."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(self._leaves)]

    def put(self, room: int, window: int) -> None:
        self._windows[room].append(window)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        at = room + self._leaves
        while at:
            self._count[at] += by
            at >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, window) of the tightest one with room for ``length``."""
        at = length + self._leaves
        if not self._count[at]:
            while at > 1 and (at & 1 or not self._count[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self._leaves:
                at = 2 * at if self._count[2 * at] else 2 * at + 1
        room = at - self._leaves
        self._change(room, -1)
        return room, self._windows[room].pop()


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Pack pieces of the given lengths: window and offset of each, and the number of windows."""
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    spaces, used = OpenWindows(capacity), 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        room, at = spaces.take(length) or (capacity, used)
        used += at == used
        window[piece], offset[piece] = at, capacity - room
        if room > length:
            spaces.put(room - length, at)
    return window, offset, used


def _pieces(counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut documents into full windows and a remainder: document, start and length of each piece."""
    parts = -(-counts // capacity)
    doc = np.repeat(np.arange(len(counts)), parts)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)) * capacity
    return doc, start, np.minimum(counts[doc] - start, capacity)


def pack(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
         sequence_tokens: int = SEQUENCE_TOKENS, separator_id: int = SEPARATOR_ID) -> DataFrame:
    """Tokenise documents and pack them into sequences.

    ``tokenizer_path`` is a file of the ``tokenizers`` library that every
    executor can read, for a tokenizer that drops white space.

    Returns one row per piece of a document: ``doc_id, start`` (the document's
    tokens before it), ``length, doc_tokens`` (all the document's, with the
    separator), ``sequence_id, offset`` (place in the sequence; offsets leave no
    gaps) and ``ids`` (binary: unsigned 32-bit little-endian). A null or blank
    text is a separator alone. Repeated rows and null ids are packed like any
    other. Other columns are ignored.
    """
    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs a worker per core; threads of the tokenizer's own would only take memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = WordTokenizer(tokenizer_path)
        next_id = TaskContext.get().partitionId() << 33
        pool, held = [], 0

        def write() -> pa.RecordBatch:
            nonlocal next_id
            names = pa.concat_arrays([x[0] for x in pool])
            ids = np.concatenate([x[1] for x in pool])
            counts = np.concatenate([x[2] for x in pool])
            first = np.cumsum(counts) - counts
            doc, start, length = _pieces(counts, sequence_tokens)
            window, offset, used = best_fit(length, sequence_tokens)
            order = np.lexsort((offset, window))
            begin = (first[doc] + start)[order]
            size = length[order]
            ends = np.concatenate([[0], np.cumsum(size)])
            packed = np.concatenate([ids[i:i + n] for i, n in zip(begin.tolist(), size.tolist(), strict=True)])
            data = pa.Array.from_buffers(pa.binary(), len(size), [
                None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(packed.astype("<u4", copy=False))])
            out = pa.RecordBatch.from_arrays(
                [names.take(pa.array(doc[order])), pa.array(start[order]), pa.array(size),
                 pa.array(counts[doc[order]]), pa.array(window[order] + next_id), pa.array(offset[order]), data],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            next_id += used
            return out

        for batch in batches:
            # A copy, since a part of the batch would keep all its texts in memory.
            names = batch["doc_id"].take(pa.array(np.arange(len(batch))))
            texts = batch["text"]
            del batch
            for words in scan_words(texts, fold=False, size=SMALL_SLICE_BYTES):
                ids, bounds = tokenizer.encode(words)
                ids = np.insert(ids, bounds[1:], separator_id)
                pool.append((names.slice(words.row, len(words)), ids, np.diff(bounds) + 1))
                held += len(ids)
                if held >= POOL_TOKENS:
                    yield write()
                    pool, held = [], 0
            # The next batch is read only after this one's texts are gone.
            texts = words = None
        if pool:
            yield write()

    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, start long, length long, doc_tokens long, "
                                "sequence_id long, offset long, ids binary")
