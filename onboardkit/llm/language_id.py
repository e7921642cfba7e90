"""Language identification by error-correcting output codes.

Every language has a codeword of bits. For each bit, a logistic classifier over
hashed three-byte sequences tells the languages with a 1 from those with a 0. A
document gets the language whose codeword costs the least, each bit weighted by
how reliable its classifier is; a near tie is marked as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onboardkit.llm.textscan import text_slices
from onboardkit.llm.workers import frugal

SLOT_BITS = 12
#: Labelled documents to learn from: more are thinned out by hash to about this number.
LEARN_FROM = 5_000
#: Bits of a codeword when there are too many languages for every split of them.
MAX_BITS = 63
PASSES = 12
#: Probability by which the best language must lead for a clear answer.
CLEAR_LEAD = 0.2
UNKNOWN = "und"
#: Texts whose shares are held at once, at up to 48 KB each.
TEXTS_AT_ONCE = 512

_LETTERS = np.full(256, 0x20, np.uint8)
_LETTERS[0x61:0x7B] = np.arange(0x61, 0x7B)
_LETTERS[0x41:0x5B] = np.arange(0x61, 0x7B)
_LETTERS[0x80:] = np.arange(0x80, 0x100)


def sequence_shares(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text, the share of each slot among its three-byte sequences of letters."""
    letters = _LETTERS[data].astype(np.uint32)
    n = len(bounds) - 1
    if len(letters) < 3:
        return np.zeros((n, 1 << SLOT_BITS), np.float32)
    key = letters[:-2] * np.uint32(0x9E3779B1) ^ letters[1:-1] * np.uint32(0x85EBCA77) ^ letters[2:] * np.uint32(0xC2B2AE3D)
    slot = ((key * np.uint32(0x27D4EB2F)) >> np.uint32(32 - SLOT_BITS)).astype(np.int64)
    text = np.repeat(np.arange(n), np.diff(bounds))
    space = letters == 0x20
    whole = (text[:-2] == text[2:]) & (space[:-2].astype(np.int8) + space[1:-1] + space[2:] < 2)
    counts = np.bincount(text[:-2][whole] << SLOT_BITS | slot[whole], minlength=n << SLOT_BITS).reshape(n, -1)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)


def codewords(languages: int) -> np.ndarray:
    """A row of bits for each language: every split of them into two, or random splits if too many."""
    if languages < 2:
        return np.ones((languages, 1), bool)
    if 2 ** (languages - 1) - 1 <= MAX_BITS:
        return np.array([[language == 0 or split >> (language - 1) & 1 for split in range(2 ** (languages - 1) - 1)]
                         for language in range(languages)], bool)
    return np.random.default_rng(5).random((languages, MAX_BITS)) < 0.5


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    trust: np.ndarray

    def probabilities(self, shares: np.ndarray) -> np.ndarray:
        """For each text, how likely each language is."""
        margin = shares @ self.weights[:-1] + self.weights[-1]
        code = codewords(len(self.languages)) * 2.0 - 1
        cost = (np.logaddexp(0, -margin[:, None] * code[None]) * self.trust).sum(2)
        odds = np.exp(cost.min(1, keepdims=True) - cost)
        return odds / odds.sum(1, keepdims=True)


def fit_bits(shares: np.ndarray, language: np.ndarray, languages: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the bit classifiers, the last row being their intercepts, and how far to trust each."""
    bits = codewords(languages)[language].astype(np.float32)
    weights = np.zeros((shares.shape[1] + 1, bits.shape[1]), np.float32)
    squares = np.full_like(weights, 1e-6)
    rows = np.hstack([shares, np.ones((len(shares), 1), np.float32)])
    order = np.random.default_rng(3)
    for _ in range(PASSES):
        for at in np.array_split(order.permutation(len(rows)), max(1, len(rows) // 64)):
            error = 1 / (1 + np.exp(-np.clip(rows[at] @ weights, -30, 30))) - bits[at]
            slope = rows[at].T @ error / len(at)
            squares += slope * slope
            weights -= 0.5 * slope / np.sqrt(squares)
    right = ((rows @ weights > 0) == (bits > 0.5)).mean(0) if len(rows) else np.ones(bits.shape[1])
    return weights, np.maximum(2 * right - 1, 0.01)


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from documents with ``doc_id, text, lang``; the sample is bounded, so one task sees all of it."""
    labelled = labelled.where("lang is not null").select("doc_id", "text", "lang")
    share = min(1.0, LEARN_FROM / max(labelled.count(), 1))
    # Copies of a text are thinned out like any other documents, so no text fills the sample.
    order = F.xxhash64("doc_id", "text", "lang")
    sample = labelled.where(F.pmod(order, F.lit(1 << 20)) < share * (1 << 20))

    @frugal
    def run(batches):
        shares, names = [np.zeros((0, 1 << SLOT_BITS), np.float32)], []
        for batch in batches:
            names += batch["lang"].to_pylist()
            shares += [sequence_shares(data, bounds) for _, data, bounds in text_slices(batch["text"], TEXTS_AT_ONCE)]
        languages, index = np.unique(np.array(names, object).astype(str), return_inverse=True)
        weights, trust = fit_bits(np.concatenate(shares), index, len(languages))
        yield pa.RecordBatch.from_pylist([{
            "languages": languages.tolist(), "weights": weights.astype("<f4").tobytes(), "trust": trust.tolist()}])

    found = (sample.repartition(1).sortWithinPartitions(order)
             .mapInArrow(run, "languages array<string>, weights binary, trust array<double>").first())
    if found is None or not found["languages"]:
        return LanguageModel([], np.zeros(((1 << SLOT_BITS) + 1, 1), np.float32), np.ones(1))
    trust = np.array(found["trust"])
    return LanguageModel(found["languages"], np.frombuffer(found["weights"], "<f4").reshape(-1, len(trust)), trust)


def identify_language(docs: DataFrame) -> DataFrame:
    """Predict every document's language with a model that a third of them had no part in.

    ``docs`` has ``doc_id, text, lang``; ``lang`` may be null and is only learned
    from. Returns one row per document: ``doc_id``; ``held_out``, whether its label
    was never learned from; ``lang_pred``, a learned language, or ``und`` for a null
    text, one without a letter, or if no language was learned; ``score``, the
    probability of that language (0 for ``und``); ``ambiguous``, whether another
    language comes close. Repeated rows get the same answer. Other columns are ignored.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = learn_languages(docs.where(~F.col("held_out")))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @frugal
    def run(batches):
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for row, data, bounds in text_slices(batch["text"], TEXTS_AT_ONCE):
                rows = slice(row, row + len(bounds) - 1)
                ascii_letters = np.concatenate([[0], np.cumsum((_LETTERS[data] != 0x20) & (data < 0x80))])
                spelled = np.diff(ascii_letters[bounds]) > 0
                for k in np.flatnonzero(~spelled):
                    spelled[k] = any(map(str.isalpha, data[bounds[k]:bounds[k + 1]].tobytes().decode()))
                best, score = np.full(len(spelled), len(names) - 1), np.zeros(len(spelled))
                clear = np.zeros(len(spelled), bool)
                if model.languages:
                    likely = model.probabilities(sequence_shares(data, bounds))
                    ranked = np.sort(likely, axis=1)
                    lead = ranked[:, -1] - (ranked[:, -2] if likely.shape[1] > 1 else 0)
                    best = np.where(spelled, likely.argmax(1), best)
                    score, clear = np.where(spelled, ranked[:, -1], 0), spelled & (lead >= CLEAR_LEAD)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][rows], batch["held_out"][rows], pa.array(names[best], pa.string()),
                     pa.array(score.astype(float)), pa.array(~clear)],
                    ["doc_id", "held_out", "lang_pred", "score", "ambiguous"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.drop("lang").mapInArrow(
        run, f"doc_id {kind}, held_out boolean, lang_pred string, score double, ambiguous boolean")
