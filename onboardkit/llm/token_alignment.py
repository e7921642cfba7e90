"""Which tokens of two tokenizers stand for the same bytes of a text.

Both tokenizers cut the same bytes, each in its own way. All tokens become byte
intervals; sorted by start, they fall into groups where a start reaches the largest
end so far. A group is the smallest stretch of text that both cut at its ends. Within
groups, every pair of tokens that share a byte is a link.

How many documents of the corpus hold a pair of ids linked tells which id of one
vocabulary answers best to an id of the other.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onboardkit.llm.byte_pairs import batch_slices
from onboardkit.llm.packing import TokenTable
from onboardkit.llm.scratch import Scratch
from onboardkit.llm.textscan import hash_spans
from onboardkit.llm.workers import frugal

#: Bytes of text that are aligned at once; a longer text is aligned alone.
ALIGN_BYTES = 1 << 17
#: Most frequent pairs whose counts are sent to every task (5 MB); the others are joined.
FREQUENT_PAIRS = 1 << 18
#: Rows that pass between Spark and a Python step at once; each has some thousand links.
ARROW_ROWS = 250
#: Texts whose links are judged at once.
ROWS_AT_ONCE = 256
#: Pairs that a task counts before it passes them on.
HELD_PAIRS = 300_000

#: Distinct stretches of text, and tokens, that a task remembers before it starts anew (about 30 MB).
REMEMBERED_STRETCHES = 300_000
REMEMBERED_TOKENS = 2_000_000


def byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable bytes of Latin-1 stand for themselves, the others for the letters
    from U+0100 on, in order.
    """
    own = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + k): b for k, b in enumerate(others)}


class Spans:
    """Byte strings by number, laid out so that many can be joined at once."""

    def __init__(self, values: list[bytes]):
        self._data = np.frombuffer(b"".join(values), np.uint8)
        self.size = np.array([len(v) for v in values], np.int64)
        self._start = np.cumsum(self.size) - self.size

    def join(self, numbers: np.ndarray) -> np.ndarray:
        """The bytes of the numbered strings, in a row."""
        size = self.size[numbers]
        shift = self._start[numbers] - (np.cumsum(size) - size)
        return self._data[np.arange(size.sum()) + np.repeat(shift, size)]


class ByteLevelTokens:
    """A byte-level BPE vocabulary of the ``tokenizers`` library."""

    #: Whether one long text takes less time than its stretches one by one.
    fast_on_long = True

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        # The strings of special tokens are ordinary text here.
        self._tokenizer.encode_special_tokens = True
        byte_of = byte_of_letter()
        tokens = map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size()))
        self.spans = Spans([bytes(byte_of.get(c, 0) for c in token or "") for token in tokens])

    def encode(self, spaced: list[str]) -> list[list[int]]:
        """Ids of texts that begin with a space."""
        return [found.ids for found in self._tokenizer.encode_batch_fast(spaced, add_special_tokens=False)]


class PieceTokens:
    """A ``sentencepiece`` vocabulary that puts a space before a text."""

    fast_on_long = False

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        self._model = SentencePieceProcessor(model_file=path)
        pieces = map(self._model.id_to_piece, range(self._model.get_piece_size()))
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError(f"{path} has tokens that go on across a space; texts can't be cut at spaces for it")
        self.spans = Spans([self._bytes(k) for k in range(self._model.get_piece_size())])

    def _bytes(self, k: int) -> bytes:
        piece = self._model.id_to_piece(k)
        return bytes([int(piece[3:-1], 16)]) if self._model.is_byte(k) else piece.replace("▁", " ").encode()

    def encode(self, spaced: list[str]) -> list[list[int]]:
        """Ids of texts that begin with a space."""
        return self._model.encode([text[1:] for text in spaced], num_threads=1)


def coalesce(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Number the groups of intervals that are joined by overlaps; touching is not enough."""
    order = np.lexsort((start,))
    reach = np.maximum.accumulate(end[order])
    opens = np.ones(len(order), np.int64)
    opens[1:] = start[order][1:] >= reach[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(opens) - 1
    return group


def overlaps(start_a: np.ndarray, end_a: np.ndarray, start_b: np.ndarray,
             end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of A and B intervals that share a byte; each side is in order, without overlaps."""
    first = np.searchsorted(end_b, start_a, side="right")
    held = np.maximum(np.searchsorted(start_b, end_a, side="left") - first, 0)
    a = np.repeat(np.arange(len(start_a)), held)
    return a, np.arange(len(a)) + np.repeat(first - (np.cumsum(held) - held), held)


def _ends_character(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each place is surely no white space.

    Characters of which some in their range are white space don't count.
    """
    last, second, third = (data[np.maximum(at - k, 0)] for k in (1, 2, 3))
    return (last > 0x20) & (last < 0x7F) | (at >= 3) & (last > 0x7F) & (
        (second >= 0xC3) & (second <= 0xDF)
        | (second >= 0x80) & (second < 0xC0) & ((third == 0xE0) | (third >= 0xE4) & (third <= 0xEF)))


def stretches(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where texts can be cut so that both tokenizers give the same tokens as for the whole.

    That is at every space that follows a character other than white space and doesn't
    end its text. ``bounds`` are those of the texts; returns the places of the cuts, text
    starts included, with the number of the text of each.
    """
    at = np.flatnonzero(data == 0x20)
    ends = np.zeros(len(data) + 1, bool)
    ends[bounds] = True
    cut = np.zeros(len(data) + 1, bool)
    cut[at[_ends_character(data, at) & ~ends[at + 1]]] = True
    cut[bounds[:-1]] = True
    cuts = np.flatnonzero(cut[:len(data)])
    return cuts, np.repeat(np.arange(len(bounds) - 1), np.diff(np.searchsorted(cuts, bounds)))


def _encode_each(side: ByteLevelTokens | PieceTokens, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    found = side.encode([text.decode() for text in texts])
    return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))


def _encode_joined(side: ByteLevelTokens | PieceTokens, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray] | None:
    """Encode stretches as one text; None if the tokens don't give it back exactly."""
    whole = b"".join(texts)
    ids = np.array(side.encode([whole.decode()])[0] if whole else [], np.uint32)
    if side.spans.join(ids).tobytes() != whole:
        return None
    ends = np.cumsum(side.spans.size[ids])
    bounds = np.searchsorted(ends, np.cumsum([len(text) for text in texts]), side="right")
    return ids, np.diff(bounds, prepend=0)


class StretchTokens:
    """Tokens of both vocabularies for stretches of text; a stretch seen before is looked up."""

    def __init__(self, a: ByteLevelTokens, b: PieceTokens):
        self.sides = (a, b)
        self._forget()

    def _forget(self) -> None:
        self._tables, self._held = (TokenTable(), TokenTable()), 0

    def encode(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each side, the ids of all stretches in a row and their bounds."""
        if len(self._tables[0]) > REMEMBERED_STRETCHES or self._held > REMEMBERED_TOKENS:
            self._forget()
        keys, first, inverse = np.unique(hash_spans(data, start, end), return_index=True, return_inverse=True)
        new = self._tables[0].lacks(keys)
        first = first[new]
        joined = _ends_character(data, end[first])
        for some in (joined, ~joined):
            texts = [data[i:j].tobytes() for i, j in zip(start[first[some]].tolist(), end[first[some]].tolist(), strict=True)]
            for side, table in zip(self.sides, self._tables, strict=True):
                found = _encode_joined(side, texts) if side.fast_on_long and some is joined else None
                ids, counts = found or _encode_each(side, texts)
                self._held += len(ids)
                table.add(keys[new][some], ids, counts)
        return [table.ids_of(keys, inverse) for table in self._tables]


def _whole(spans: Spans, ids: np.ndarray, owner: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Which texts the tokens give back byte by byte."""
    joined = spans.join(ids).tobytes()
    if joined == b"".join(texts):
        return np.ones(len(texts), bool)
    ends = np.cumsum(np.bincount(owner, spans.size[ids], len(texts)).astype(np.int64)).tolist()
    return np.array([joined[low:high] == text for low, high, text in zip([0, *ends[:-1]], ends, texts, strict=True)], bool)


def _lists(owner: np.ndarray, values: np.ndarray, rows: int) -> pa.Array:
    bounds = np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(bounds, values.astype(np.int32))


_NAMES = ["doc_id", "a_ids", "b_ids", "a_groups", "b_groups", "a_links", "b_links"]


def _aligned(batches: Iterator[pa.RecordBatch], byte_level_path: str, pieces_path: str) -> Iterator[pa.RecordBatch]:
    # Spark runs a worker per core; threads of the tokenizer's own would only take memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokens = StretchTokens(ByteLevelTokens(byte_level_path), PieceTokens(pieces_path))
    for batch in batches:
        texts = batch["text"].fill_null("")
        for low, high in batch_slices(pa.compute.binary_length(texts).to_numpy(), ALIGN_BYTES):
            found = align_texts(tokens, texts[low:high].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["doc_id"][low:high], *found], _NAMES)


def align(docs: DataFrame, byte_level_path: str, pieces_path: str, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Align a byte-level vocabulary (A) with a sentencepiece one (B) on every text.

    The paths are files that every executor can read. A's tokens are those of a space
    and the text; B's tokenizer adds that space itself.

    Returns one row per input row: ``doc_id``; ``a_ids, b_ids``, the tokens in order;
    ``a_groups, b_groups``, the number of each token's group in its text, from 0;
    ``a_links, b_links``, the ids of each pair of tokens that share a byte. A text
    that either vocabulary can't give back exactly has no tokens, nor has a null or
    empty one. Repeated rows and null ids are aligned like any other. Other columns are
    ignored.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(frugal(lambda batches: _aligned(batches, byte_level_path, pieces_path)),
                           f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                           + ", ".join(f"{name} array<int>" for name in _NAMES[1:]))


def align_texts(tokens: StretchTokens, texts: list[str]) -> list[pa.Array]:
    """The six lists of ``align`` for some texts."""
    spaced = [b" " + text.encode() if text else b"" for text in texts]
    data = np.frombuffer(b"".join(spaced), np.uint8)
    start, owner = stretches(data, np.concatenate([[0], np.cumsum([len(text) for text in spaced])]))
    ids, of_text, good = [], [], np.ones(len(texts), bool)
    for side, (found, bounds) in zip(tokens.sides, tokens.encode(data, start, np.append(start[1:], len(data))), strict=True):
        ids.append(found)
        of_text.append(np.repeat(owner, np.diff(bounds)))
        good &= _whole(side.spans, found, of_text[-1], spaced)
    ends = []
    for k, side in enumerate(tokens.sides):
        keep = good[of_text[k]]
        ids[k], of_text[k] = ids[k][keep], of_text[k][keep]
        ends.append(np.cumsum(side.spans.size[ids[k]]))
    starts = [end - side.spans.size[i] for end, side, i in zip(ends, tokens.sides, ids, strict=True)]
    # Groups never span two texts, since both vocabularies end a token where a text ends.
    group = coalesce(np.concatenate(starts), np.concatenate(ends))
    groups = np.split(group, [len(ids[0])])
    first = np.zeros(len(texts), np.int64)
    opens = np.flatnonzero(np.diff(of_text[0], prepend=-1))
    first[of_text[0][opens]] = groups[0][opens]
    at_a, at_b = overlaps(starts[0], ends[0], starts[1], ends[1])
    return [*(_lists(of_text[k], ids[k], len(texts)) for k in (0, 1)),
            *(_lists(of_text[k], groups[k] - first[of_text[k]], len(texts)) for k in (0, 1)),
            _lists(of_text[0][at_a], ids[0][at_a], len(texts)), _lists(of_text[0][at_a], ids[1][at_b], len(texts))]


def _flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column and the row of each."""
    counts = pa.compute.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), counts)


def _ends_group(row: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Which tokens of one side are the last of their group."""
    last = np.ones(len(row), bool)
    last[:-1] = (row[1:] != row[:-1]) | (group[1:] != group[:-1])
    return last


class GroupDigests:
    """Digests of the ids of all groups of a text.

    What is hashed is ``a1,a2|b1;a3|b2,b3``: ids of A, ids of B, the next group. The
    digest is empty for a text without tokens.
    """

    def __init__(self):
        self._numbers = Spans([])

    def of(self, batch: pa.RecordBatch) -> tuple[np.ndarray, list[str]]:
        """The number of groups and the digest for each row of aligned texts."""
        (a, row_a), (b, row_b) = _flat(batch["a_ids"]), _flat(batch["b_ids"])
        ids = np.concatenate([a, b]).astype(np.int64)
        most = int(ids.max(initial=0))
        if most * 3 + 3 > len(self._numbers.size):
            self._numbers = Spans([f"{k}{mark}".encode() for k in range(max(1 << 16, most + 1)) for mark in ",|;"])
        # Each group has tokens of both sides: A's ids come first, then B's, then the next group.
        last_a, last_b = (_ends_group(row, batch[name].flatten().to_numpy())
                          for row, name in ((row_a, "a_groups"), (row_b, "b_groups")))
        held_a, held_b = (np.diff(np.flatnonzero(last), prepend=-1) for last in (last_a, last_b))
        place = np.concatenate([np.arange(len(a)) + np.repeat(np.cumsum(held_b) - held_b, held_a),
                                np.arange(len(b)) + np.repeat(np.cumsum(held_a), held_b)])
        marked = np.empty(len(ids), np.int64)
        marked[place] = ids * 3 + np.concatenate([last_a, last_b * 2])
        listing = self._numbers.join(marked).tobytes()
        sizes = self._numbers.size[marked]
        tokens = np.cumsum(np.bincount(row_a, minlength=len(batch)) + np.bincount(row_b, minlength=len(batch)))
        ends = np.concatenate([[0], np.cumsum(sizes)])[tokens].tolist()
        return np.bincount(row_a[last_a], minlength=len(batch)), [
            hashlib.sha256(listing[i:j - 1]).hexdigest() if j > i else "" for i, j in zip([0, *ends[:-1]], ends, strict=True)]


def _pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The linked pairs of ids of a batch, A's in the upper half of a number, and the row of each."""
    a, row = _flat(batch["a_links"])
    return a.astype(np.int64) << 32 | batch["b_links"].flatten().to_numpy(), row


class PairCounts:
    """How many of the texts seen so far hold each pair of ids linked."""

    def __init__(self):
        self.pairs, self.docs = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, batch: pa.RecordBatch) -> None:
        a, row = _flat(batch["a_links"])
        b = batch["b_links"].flatten().to_numpy()
        # One number for pair and row, so that a plain sort finds a text's repeated pairs.
        most_b = int(b.max(initial=0)) + 1
        both = np.sort((a.astype(np.int64) * most_b + b) * len(batch) + row)
        pair = both[np.diff(both, prepend=-1) > 0] // max(len(batch), 1)
        opens = np.flatnonzero(np.diff(pair, prepend=-1))
        found, once = pair[opens], np.diff(np.append(opens, len(pair)))
        found = found // most_b << 32 | found % most_b
        self.pairs, at = np.unique(np.concatenate([self.pairs, found]), return_inverse=True)
        self.docs = np.bincount(at, np.concatenate([self.docs, once]), len(self.pairs)).astype(np.int64)


def summarise(docs: DataFrame, byte_level_path: str, pieces_path: str, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Align ``doc_id, text`` rows as ``align`` does, but keep only what judging links takes.

    Returns two tables. The first has, per row, ``doc_id, n_a, n_b, n_groups,
    groups_sha256`` (see ``GroupDigests``) and ``a_links, b_links``. The second has
    ``a, b``, a pair of ids; ``n_docs``, the rows that hold it linked; and ``best``,
    whether no other id of B is linked with this id of A in more rows. Tasks add up
    their own rows before the shuffle.
    """
    docs = docs.select("doc_id", "text")
    fields = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "a_links", "b_links", "pair", "n_docs"]
    kind = docs.schema["doc_id"].dataType.simpleString()

    def counted(counts: PairCounts, doc_type: pa.DataType) -> pa.RecordBatch:
        none = [pa.nulls(len(counts.pairs), t) for t in (
            doc_type, pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()))]
        return pa.RecordBatch.from_arrays([*none, pa.array(counts.pairs), pa.array(counts.docs)], fields)

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests, counts, doc_type = GroupDigests(), PairCounts(), None
        for batch in _aligned(batches, byte_level_path, pieces_path):
            doc_type = batch["doc_id"].type
            groups, listed = digests.of(batch)
            sizes = [pa.compute.list_value_length(batch[name]).cast(pa.int64()) for name in ("a_ids", "b_ids")]
            none = pa.nulls(len(batch), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *sizes, pa.array(groups), pa.array(listed), batch["a_links"], batch["b_links"], none, none], fields)
            counts.add(batch)
            if len(counts.pairs) > HELD_PAIRS:
                yield counted(counts, doc_type)
                counts = PairCounts()
        if len(counts.pairs):
            yield counted(counts, doc_type)

    stored = scratch.save(docs.mapInArrow(
        run, f"doc_id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, "
             "a_links array<int>, b_links array<int>, pair long, n_docs long"), ARROW_ROWS)
    counts = (stored.where("pair is not null").groupBy("pair").agg(F.sum("n_docs").alias("n_docs"))
              .select(F.shiftright("pair", 32).cast("int").alias("a"),
                      F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("b"), "n_docs"))
    most = counts.groupBy("a").agg(F.max("n_docs").alias("most"))
    counts = counts.join(most, "a").select("a", "b", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))
    return stored.where("pair is null").drop("pair", "n_docs"), scratch.save(counts)


def score_links(aligned: DataFrame, counts: DataFrame, scratch: Scratch) -> DataFrame:
    """Judge the links of each document by the corpus-wide counts of their pairs.

    ``aligned`` has ``a_links, b_links`` and others, which stay. Adds ``n_links``,
    ``n_best`` (links with a best pair of their id of A) and ``count_sum`` (documents
    of each link's pair, summed). Tasks look up the most frequent pairs, a table of
    fixed size; what a document has of other pairs is joined.
    """
    top = counts.orderBy(F.desc("n_docs"), "a", "b").limit(FREQUENT_PAIRS).toArrow()
    pair = top["a"].to_numpy().astype(np.int64) << 32 | top["b"].to_numpy()
    order = np.argsort(pair)
    shared = aligned.sparkSession.sparkContext.broadcast(
        (pair[order], top["n_docs"].to_numpy()[order], top["best"].to_numpy()[order]))
    kept = [c for c in aligned.columns if c not in ("a_links", "b_links")]
    rare_type = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int64())]))

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n_docs, best = shared.value
        for batch in (whole.slice(low, ROWS_AT_ONCE) for whole in batches for low in range(0, len(whole), ROWS_AT_ONCE)):
            pair, row = _pairs(batch)
            at = np.minimum(np.searchsorted(known, pair), max(len(known) - 1, 0))
            hit = known[at] == pair if len(known) else np.zeros(len(pair), bool)
            sums = np.bincount(row[hit], n_docs[at[hit]], len(batch)).astype(np.int64)
            good = np.bincount(row[hit], best[at[hit]], len(batch)).astype(np.int64)
            left: list[list[dict]] = [[] for _ in range(len(batch))]
            others, times = np.unique(np.stack([row[~hit], pair[~hit]]), axis=1, return_counts=True)
            for k, p, n in zip(*others.tolist(), times.tolist(), strict=True):
                left[k].append({"a": p >> 32, "b": p & 0xFFFFFFFF, "times": n})
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array(np.bincount(row, minlength=len(batch))), pa.array(good),
                 pa.array(sums), pa.array(left, rare_type)], [*kept, "n_links", "n_best", "count_sum", "rare"])

    fields = ", ".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in kept)
    scored = scratch.save(aligned.mapInArrow(
        run, f"{fields}, n_links long, n_best long, count_sum long, rare array<struct<a: int, b: int, times: long>>")
        .withColumn("row", F.monotonically_increasing_id()), ARROW_ROWS)
    rest = (scored.select("row", F.inline("rare")).join(counts, ["a", "b"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
        F.sum(F.col("times") * F.col("n_docs")).alias("more_sum")))
    return scored.join(rest, "row", "left").select(
        *kept, "n_links", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"))
