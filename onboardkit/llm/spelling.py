"""Grouping spelling variants: rare words that are one edit away from a common one.

Comparing every word with every other would grow with the square of the
vocabulary. Instead, letters are mapped to a few symbols. Words one edit apart are
at most one edit apart in symbols too, so each reduced word's neighbours by one
edit are generated and looked up in the reduced vocabulary. The words behind the
matches are then compared letter by letter.

A bounded bit filter of the reduced vocabulary drops nearly all generated
neighbours inside the task that makes them; the join decides exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onboardkit.llm.keyfilter import key_filter, may_contain
from onboardkit.llm.scratch import Scratch
from onboardkit.llm.textscan import mix
from onboardkit.llm.workers import frugal

#: Letters of a word: A-Z in either case and those of Latin-1, with its two signs in their range.
WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 5
MIN_COUNT = 3
#: A word is a variant of a near one that occurs at least this many times as often.
RATIO = 2
#: Symbols that letters are mapped to: more make more neighbours, fewer more chance matches.
SYMBOLS = 8
#: Words whose neighbours are made at once.
WORDS_AT_ONCE = 20_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BASE = np.uint64(0x9E3779B97F4A7C15)


def count_words(docs: DataFrame, text_col: str = "text", pattern: str = WORD_PATTERN,
                min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """The words of all texts, A-Z in lower case, with how often each occurs: ``word, n``."""
    found = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(pattern), F.lit(0))).alias("word"))
    return (found.where(F.length("word") >= min_letters)
            .groupBy(F.translate("word", _UPPER, _LOWER).alias("word")).agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words of one length, and their symbols, one row for each."""
    texts = words.to_pylist()
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        letters = np.frombuffer("".join(texts[k] for k in at.tolist()).encode("utf-32-le"), np.uint32)
        yield at, letters.reshape(len(at), length).astype(np.uint64) % np.uint64(SYMBOLS) + np.uint64(1)


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(length, _BASE)]), dtype=np.uint64)


def reduced_codes(symbols: np.ndarray) -> np.ndarray:
    """A 64-bit code for each row of symbols; rows of any length with equal symbols have equal codes."""
    return mix((symbols * _powers(symbols.shape[1] - 1)).sum(axis=1, dtype=np.uint64))


def neighbour_codes(symbols: np.ndarray) -> np.ndarray:
    """Codes of each row's symbols after every insertion, removal or replacement of one, and of the row itself."""
    rows, length = symbols.shape
    power = _powers(length)
    # before[k]: the first k symbols in place; after[k]: those from k on, as if k were their place.
    terms = symbols * power[:length]
    none = np.zeros((rows, 1), np.uint64)
    before = np.concatenate([none, np.cumsum(terms, axis=1, dtype=np.uint64)], axis=1)
    after = before[:, -1:] - before
    shorter = np.concatenate([none, np.cumsum(symbols[:, 1:] * power[:length - 1], axis=1, dtype=np.uint64)], axis=1)
    shorter = shorter[:, -1:] - shorter
    found = [before[:, -1:], before[:, :-1] + shorter]
    for symbol in range(1, SYMBOLS + 1):
        found.append(before[:, :-1] + after[:, 1:] + np.uint64(symbol) * power[:length])
        found.append(before + after * _BASE + np.uint64(symbol) * power)
    return mix(np.concatenate(found, axis=1))


def _with_codes(words: DataFrame) -> DataFrame:
    """``word, n`` with the ``code`` of each reduced word."""
    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.zeros(len(batch), np.uint64)
            for at, symbols in _by_length(batch["word"]):
                codes[at] = reduced_codes(symbols)
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array(codes.view(np.int64))],
                                             ["word", "n", "code"])

    return words.select("word", "n").mapInArrow(run, "word string, n long, code long")


def near_words(words: DataFrame, scratch: Scratch) -> DataFrame:
    """All ordered pairs of words that differ by one inserted, removed or replaced character.

    ``words`` has ``word, n`` with each word once. Returns ``word, other, other_n``.
    """
    coded = scratch.save(_with_codes(words))
    wanted = words.sparkSession.sparkContext.broadcast(key_filter(coded, "code"))

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), WORDS_AT_ONCE):
                for at, symbols in _by_length(batch["word"].slice(low, WORDS_AT_ONCE)):
                    own, near = reduced_codes(symbols), np.sort(neighbour_codes(symbols), axis=1)
                    # Each pair of reduced words is found from both sides; one is enough.
                    keep = may_contain(wanted.value, near) & (near >= own[:, None])
                    keep[:, 1:] &= near[:, 1:] != near[:, :-1]
                    row, column = np.nonzero(keep)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own[row].view(np.int64)), pa.array(near[row, column].view(np.int64))], ["code", "near"])

    reduced = coded.groupBy("code").agg(F.min("word").alias("word")).select("word")
    near = reduced.mapInArrow(run, "code long, near long")
    left = coded.select("code", "word", "n")
    right = coded.select(F.col("code").alias("near"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    # Pairs with the same reduced word come in both orders from the join, the others in one.
    same = F.col("code") == F.col("near")
    pairs = near.join(left, "code").join(right, "near").where(
        (F.levenshtein("word", "other", 1) == 1) & (~same | (F.col("word") < F.col("other"))))
    both = F.inline(F.array(F.struct("word", "other", "other_n"),
                            F.struct(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n"))))
    return pairs.select(both)


def _roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """Follow forms to the last: ``word, root`` for every word with a form.

    Each round doubles the way that a word has gone, and the number of times a
    word occurs at least doubles from form to form, so there are few rounds.
    """
    reached = scratch.save(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = scratch.save(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                        F.col("next").isNotNull().alias("moved")))
        scratch.drop(reached)
        reached = step
        if step.where("moved").isEmpty():
            return step.select("word", "root")


def spelling_variants(docs: DataFrame, text_col: str = "text", pattern: str = WORD_PATTERN,
                      min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """Group the words of a corpus by the spelling that they most likely stand for.

    Words are matches of ``pattern`` with A-Z in lower case, of at least
    ``min_letters`` characters, that occur ``min_count`` times or more in all texts. Two
    are near if they differ by one inserted, removed or replaced character.

    Returns one row per word: ``word``; ``form``, its near word that occurs most often
    (of equals the first in order), if that is ``ratio`` times as often as the word
    itself, else null; ``root``, the last of the forms that follow from the word, which
    is the word itself without a form; ``n``, how often it occurs; ``n_near``, its near
    words; ``form_n``, how often the form occurs. Null and empty texts have no
    words; repeated rows count again. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "spelling")
    words = scratch.save(count_words(docs, text_col, pattern, min_letters, min_count))
    best = near_words(words, scratch).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct(-F.col("other_n"), F.col("other").alias("form"))).alias("best"))
    best_n = -F.col("best")["col1"]
    judged = words.join(best, "word", "left").withColumn("close", best_n >= F.col("n") * ratio)
    judged = scratch.save(judged.select(
        "word", F.when(F.col("close"), F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("close"), best_n).alias("form_n")))
    roots = _roots(judged.where("form is not null"), scratch)
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
