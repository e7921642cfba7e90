"""Toxicity scores: logistic regression over hashed word sequences.

Features are single words, pairs of neighbours and pairs with one word between
them, hashed into a fixed number of slots. The weights are learned online by
FTRL-proximal: each slot has a learning rate of its own, and an L1 penalty keeps
most weights at zero, so what is left is small enough to send to every task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onboardkit.llm.textscan import ALPHANUMERIC, Words, mix, scan_words
from onboardkit.llm.workers import frugal

SLOT_BITS = 20
#: Labelled documents to learn from: more are thinned out by hash to about this number.
LEARN_FROM = 20_000
PASSES = 4
#: A document is called toxic from this score on.
TOXIC_FROM = 0.7

#: Among the least log losses on a third of the learning documents, of rates from 0.3 to 3 and penalties from 1 to 30.
_ALPHA, _BETA, _L1, _L2 = 3.0, 1.0, 10.0, 0.1


def slots(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all features, and the text of each; a text repeats a slot as often as it occurs."""
    text, h = words.text_of_word(), words.hash
    out, owner = [h], [text]
    for gap, salt in ((1, 0x9E3779B1), (2, 0x85EBCA77)):
        same = text[gap:] == text[:-gap]
        out.append(mix(h[:-gap][same] * np.uint64(salt) + h[gap:][same]))
        owner.append(text[gap:][same])
    return (np.concatenate(out) >> np.uint64(64 - SLOT_BITS)).astype(np.int64), np.concatenate(owner)


class Ftrl:
    """FTRL-proximal for binary features; slot 0 also serves as the intercept."""

    def __init__(self) -> None:
        self.z = np.zeros(1 << SLOT_BITS)
        self.n = np.zeros(1 << SLOT_BITS)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        weight = -(z - np.sign(z) * _L1) / ((_BETA + np.sqrt(n)) / _ALPHA + _L2)
        return np.where(np.abs(z) > _L1, weight, 0.0)

    def learn(self, at: np.ndarray, label: int) -> None:
        weight = self.weights(at)
        error = 1 / (1 + np.exp(-np.clip(weight.sum(), -30, 30))) - label
        n = self.n[at]
        self.z[at] += error - (np.sqrt(n + error * error) - np.sqrt(n)) / _ALPHA * weight
        self.n[at] = n + error * error


def learn_weights(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Slots with a weight, and the weights, from documents with ``doc_id, text, toxic``.

    Labels other than 0 and 1 are left out. The sample is bounded, so one task
    learns from all of it, in an order given by hash.
    """
    labelled = labelled.where("toxic in (0, 1)").select("doc_id", "text", F.col("toxic").cast("int"))
    share = min(1.0, LEARN_FROM / max(labelled.count(), 1))
    order = F.xxhash64("doc_id", "text")
    sample = labelled.where(F.pmod(order, F.lit(1 << 20)) < share * (1 << 20))

    @frugal
    def run(batches):
        seen = []
        for batch in batches:
            labels = batch["toxic"].to_numpy()
            for words in scan_words(batch["text"], ALPHANUMERIC):
                at, text = slots(words)
                both = np.unique(text << SLOT_BITS | at)
                cuts = np.searchsorted(both, np.arange(len(words) + 1) << SLOT_BITS)
                for k in range(len(words)):
                    own = (both[cuts[k]:cuts[k + 1]] & ((1 << SLOT_BITS) - 1)).astype(np.int32)
                    seen.append((np.union1d(own, [0]), int(labels[words.row + k])))
        model = Ftrl()
        for _ in range(PASSES):
            for at, label in seen:
                model.learn(at, label)
        weights = model.weights()
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], ["slot", "weight"])

    found = (sample.repartition(1).sortWithinPartitions(order).select("text", "toxic")
             .mapInArrow(run, "slot long, weight double").toArrow())
    return found["slot"].to_numpy(), found["weight"].to_numpy()


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model that a third of the documents had no part in.

    ``docs`` has ``doc_id, text``; ``labels`` has ``doc_id, toxic``. Returns one row
    per document: ``doc_id``; ``held_out``, whether its label was never learned
    from; ``score``, from 0 to 1; ``predicted``, 1 from a score of 0.7 on. A null
    or blank text gets the score of a text without known words. Repeated rows score
    alike. Without labels every score is 0.5. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text", F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)).alias("held_out"))
    used, weights = learn_weights(docs.where(~F.col("held_out")).join(labels.select("doc_id", "toxic"), "doc_id"))
    model = docs.sparkSession.sparkContext.broadcast((used, weights.astype(np.float32)))

    @frugal
    def run(batches):
        table = np.zeros(1 << SLOT_BITS, np.float32)
        table[model.value[0]] = model.value[1]
        for batch in batches:
            for words in scan_words(batch["text"], ALPHANUMERIC):
                at, text = slots(words)
                known = table[at] != 0
                both = np.unique(text[known] << SLOT_BITS | at[known])
                both = both[(both & ((1 << SLOT_BITS) - 1)) != 0]
                total = np.bincount(both >> SLOT_BITS, table[both & ((1 << SLOT_BITS) - 1)], len(words)) + table[0]
                rows = slice(words.row, words.row + len(words))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][rows], batch["held_out"][rows], pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))],
                    ["doc_id", "held_out", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.mapInArrow(run, f"doc_id {kind}, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
