"""Vectorised reading of text batches inside tasks.

Arrow string columns are scanned as UTF-8 bytes with numpy: word bounds, a
64-bit hash of each word, and hashes of word sequences, without creating one
Python string per word. A batch is worked through in slices of about a
megabyte, so memory depends on the longest single text, not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text per slice; one text longer than this makes a slice of its own.
SLICE_BYTES = 1 << 20
#: The same for steps that hold much else. A slice takes some 60 times its size while it is read.
SMALL_SLICE_BYTES = 1 << 18

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(_STEP)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(_STEP)
    return x ^ (x >> np.uint64(32))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(kind: str, base: int, size: int) -> np.ndarray:
    if len(_powers[kind]) < size:
        steps = np.full(1 << size.bit_length(), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind]


def _byte_classes(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Word bytes when words are runs of anything but white space (space, \t to \r).
NOT_SPACE = ~_byte_classes((0x20, 0x20), (0x09, 0x0D))
#: Word bytes when words are runs of letters and digits; other scripts' bytes count.
ALPHANUMERIC = _byte_classes((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


@dataclass
class Words:
    """The words of some consecutive texts.

    ``first`` has one entry more than there are texts: the words of text ``k``
    are ``first[k]:first[k + 1]``. ``row`` is the index of the first text in
    the batch. ``start`` and ``end`` are byte positions in ``data``, whose
    texts begin at ``text_start``.
    """

    row: int
    data: np.ndarray
    text_start: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.first))


def text_slices(texts: pa.Array, most: int | None = None, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, bytes, text bounds) slices of a string array.

    A null text counts as an empty one. Bounds are relative to the bytes. A slice has
    ``most`` texts at most.
    """
    if len(texts) == 0:
        return
    texts = texts.fill_null("").cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts), row + (most or len(texts)))
        bounds = offsets[row:stop + 1]
        yield row, data[bounds[0]:bounds[-1]], bounds - bounds[0]
        row = stop


def scan_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, fold: bool = True,
               size: int = SLICE_BYTES) -> Iterator[Words]:
    """Yield the words of a string array, slice by slice; ``fold`` makes A-Z lower case."""
    for row, data, bounds in text_slices(texts, size=size):
        if fold:
            data = _LOWER[data]
        inside = word_bytes[data]
        before = np.empty_like(inside)
        before[:1] = False
        before[1:] = inside[:-1]
        cuts = bounds[:-1][bounds[:-1] < len(data)]
        before[cuts] = False
        start = np.flatnonzero(inside & ~before)
        after = np.empty_like(inside)
        after[-1:] = False
        after[:-1] = inside[1:]
        ends = bounds[1:][bounds[1:] > 0] - 1
        after[ends] = False
        end = np.flatnonzero(inside & ~after) + 1
        first = np.searchsorted(start, bounds)
        yield Words(row, data, bounds, first, start, end, hash_spans(data, start, end))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span; equal bytes give equal hashes anywhere."""
    up = _power_table("up", _BASE, len(data) + 1)
    down = _power_table("down", _BASE_INVERSE, len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:len(data)], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, with bounds per text.

    A text of fewer words has its whole sequence as its only shingle; a text
    without words has none.
    """
    counts = np.diff(words.first)
    n = len(words.hash)
    full = np.zeros(n, np.uint64)
    if n >= size:
        view = full[:n - size + 1]
        factor = 1
        for k in range(size):
            view += words.hash[k:n - size + 1 + k] * np.uint64(factor)
            factor = factor * _STEP & _MASK
    keep = np.ones(n, bool)
    for k in range(1, size):
        at = words.first[1:] - k
        keep[at[counts >= k]] = False
    short = np.flatnonzero((counts > 0) & (counts < size))
    for text in short:
        low, high = words.first[text], words.first[text + 1]
        value = int(high - low)
        for h in words.hash[low:high].tolist():
            value = (value * _STEP + h) & _MASK
        full[low] = value
        keep[low] = True
    total = np.concatenate([[0], np.cumsum(keep)])
    return mix(full[keep]), total[words.first]


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order, with bounds per text."""
    grams, bounds = shingles(words, size)
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        grams[low:high].sort()
    keep = np.ones(len(grams), bool)
    keep[1:] = grams[1:] != grams[:-1]
    keep[bounds[:-1][bounds[:-1] < len(grams)]] = True
    return grams[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]
