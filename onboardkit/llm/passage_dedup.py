"""Passages that documents share, found by content-defined chunking.

A rolling gear hash over the last bytes of the text decides where a chunk ends: at
each word whose hash is the least of some window of words. So the same passage is
cut at the same places wherever it stands, text inserted before it only moves the
chunks, and no stretch of text goes without a cut. Where text goes on without white
space, as Chinese does, it is cut between characters, and a few bytes count as a word.

Chunks are compared by digest. Neighbouring chunks that other documents have too are
joined into passages, and passages shorter than a few lines, such as licence lines,
are left alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onboardkit.llm.scratch import Scratch
from onboardkit.llm.textscan import NOT_SPACE, hash_spans, mix, text_slices
from onboardkit.llm.workers import frugal
from onboardkit.operators.skew import join_spread

#: Bytes that the rolling hash looks back on.
GEAR_BYTES = 16
#: Words in a window, and so the most words of a chunk.
WINDOW_WORDS = 12
#: Shared chunks in a row that make a passage, in words. The hash looks back on at
#: most 8 words and a window is lost at both ends, so of any 51 shared words at least
#: 51 - 8 - 2 * 12 = 19 lie between cuts that depend on them alone.
MIN_PASSAGE_WORDS = 15
#: Bytes without white space from which a word is also cut inside.
LONG_WORD_BYTES = 48
#: Bytes that count as a word there.
UNSPACED_WORD_BYTES = 8

_GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def _slide(values: np.ndarray, pick: np.ufunc, window: int = WINDOW_WORDS) -> np.ndarray:
    """The least or greatest value of every window."""
    size = len(values) - window + 1
    out = values[:size].copy()
    for k in range(1, window):
        pick(out, values[k:k + size], out=out)
    return out


def inside_long_words(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which bytes have no white space and no text's start in the last ``LONG_WORD_BYTES``."""
    breaks = np.union1d(np.flatnonzero(~NOT_SPACE[data]), bounds)
    out = np.zeros(len(data), bool)
    long = np.flatnonzero(np.diff(breaks) > LONG_WORD_BYTES)
    for start, end in zip((breaks[long] + LONG_WORD_BYTES).tolist(), breaks[long + 1].tolist(), strict=True):
        out[start:end] = True
    return out


def _cuts_inside(data: np.ndarray, long: np.ndarray, gear: np.ndarray) -> np.ndarray:
    """Ends of characters in long words whose hash is the least of some small window of them."""
    starts = np.append((data[1:] & 0xC0) != 0x80, True)
    ends = np.flatnonzero(long & starts) + 1
    if not len(ends):
        return ends
    value = gear[ends - 1]
    least = _slide(np.pad(value, UNSPACED_WORD_BYTES - 1, constant_values=np.iinfo(np.uint32).max),
                   np.minimum, UNSPACED_WORD_BYTES)
    return ends[_slide(least, np.maximum, UNSPACED_WORD_BYTES) == value]


def chunk_ends(data: np.ndarray, bounds: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Ends of the chunks of some texts that lie one after the other; each text ends a chunk."""
    gear = _GEAR[data]
    step = 1
    while step < GEAR_BYTES:
        gear[step:] += gear[:-step] << np.uint32(step)
        step *= 2
    word = NOT_SPACE[data]
    ends = np.flatnonzero(word[:-1] & ~word[1:]) + 1
    if long.any():
        ends = np.union1d(ends, _cuts_inside(data, long, gear))
    text = np.searchsorted(bounds, ends, side="left") - 1
    keep = ends - bounds[text] >= GEAR_BYTES
    ends, text = ends[keep], text[keep]
    value = gear[ends - 1] >> np.uint32(1)
    # Gaps between the texts, so that no window has words of two.
    at = np.arange(len(ends)) + (text + 1) * (WINDOW_WORDS - 1)
    spaced = np.full(len(ends) + len(bounds) * (WINDOW_WORDS - 1), np.iinfo(np.uint32).max, np.uint32)
    spaced[at] = value
    least = _slide(spaced, np.minimum)
    # A word's hash is the least of a window if it is the greatest of the least ones around it.
    least = np.pad(least, WINDOW_WORDS - 1)
    return np.union1d(ends[_slide(least, np.maximum)[at] == value], bounds[1:][np.diff(bounds) > 0])


def cut_chunks(docs: DataFrame) -> DataFrame:
    """Chunks of each text: ``digest, doc_id, start, end`` (code points) and ``words`` begun."""
    @frugal
    def run(batches):
        for batch in batches:
            for row, data, bounds in text_slices(batch["text"]):
                if not len(data):
                    continue
                long = inside_long_words(data, bounds)
                ends = chunk_ends(data, bounds, long)
                starts = np.concatenate([[0], ends[:-1]])
                text = np.searchsorted(bounds, ends, side="left") - 1
                word = NOT_SPACE[data]
                word[1:] &= ~NOT_SPACE[data[:-1]]
                words = np.concatenate([[0], np.cumsum(word)])
                unspaced = np.concatenate([[0], np.cumsum(long)])
                begun = words[ends] - words[starts] + (unspaced[ends] - unspaced[starts]) / UNSPACED_WORD_BYTES
                points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                first = points[bounds[text]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hash_spans(data, starts, ends).view(np.int64)),
                     batch["doc_id"].slice(row).take(pa.array(text)),
                     pa.array((points[starts] - first).astype(np.int32)),
                     pa.array((points[ends] - first).astype(np.int32)),
                     pa.array(begun.astype(np.float32))],
                    ["digest", "doc_id", "start", "end", "words"])

    return docs.mapInArrow(run, "digest long, doc_id long, start int, end int, words float")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages that occur in more than one document, one row per place.

    Returns ``doc_id, start, end`` (code points, end exclusive), ``n_words`` (about),
    ``first_doc_id`` (smallest id up to which all of its text has occurred) and
    ``removed``: whether the passage can be cut out. Text is never removed from the
    first document that has it, so cutting out all removed passages loses none.

    Null and blank texts have no passages, nor have rows without an id. Rows with
    equal ids are one document. Other columns are ignored. In text without white space
    every 8 bytes count as a word.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    chunks = cut_chunks(docs.where("doc_id is not null"))
    held = (chunks.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"),
                                         F.count("*").alias("n")).where("first_doc_id < last_doc_id"))
    held = Scratch(docs.sparkSession, "shared-chunks").save(held.select("digest", "first_doc_id", "n"))
    shared = join_spread(chunks, held.drop("n"), "digest", counted=held).distinct()
    by_place = Window.partitionBy("doc_id").orderBy("start")
    apart = F.coalesce(F.lag("end").over(by_place) != F.col("start"), F.lit(True))
    own = F.col("first_doc_id") == F.col("doc_id")
    turns = apart | (F.lag("own").over(by_place) != F.col("own"))
    stretches = (shared.withColumn("own", own)
                 .withColumn("apart", apart.cast("int")).withColumn("turns", turns.cast("int"))
                 .withColumn("run", F.sum("apart").over(by_place)).withColumn("stretch", F.sum("turns").over(by_place))
                 .groupBy("doc_id", "run", "stretch")
                 .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("n_words"),
                      F.max("first_doc_id").alias("first_doc_id"), F.first("own").alias("own")))
    # A few words that an earlier document has too are no passage: they stay with the text around them.
    in_run = Window.partitionBy("doc_id", "run")
    removed = ~F.col("own") & (F.col("n_words") >= MIN_PASSAGE_WORDS)
    judged = (stretches.withColumn("run_words", F.sum("n_words").over(in_run))
              .withColumn("removed", removed | ~F.max("own").over(in_run)).where(F.col("run_words") >= MIN_PASSAGE_WORDS))
    flips = F.coalesce((F.lag("removed").over(in_run.orderBy("start")) != F.col("removed")).cast("int"), F.lit(0))
    return (judged.withColumn("flips", flips).withColumn("part", F.sum("flips").over(in_run.orderBy("start")))
            .groupBy("doc_id", "run", "part")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n_words").cast("long").alias("n_words"),
                 F.max("first_doc_id").alias("first_doc_id"), F.first("removed").alias("removed"))
            .select("doc_id", "start", "end", "n_words", "first_doc_id", "removed"))
