"""Near copies of documents: a set-similarity join on word shingles.

A document is the set of its distinct shingles (runs of five words). Two
documents link when their sets' Jaccard similarity reaches a threshold.

The join cuts a global order of all shingles into fragments, more of them for
larger sets, so that a set has about 16 to 32 shingles in each. If two sets reach
the threshold as a whole, their parts reach it in at least one fragment, since
overlaps and unions of the whole are sums over fragments. So sets are candidates
only where their parts in one fragment are nearly equal; a stock phrase that two
texts share touches only a few shingles of each. Candidates are then compared
block by block: overlaps are counted fragment by fragment, and the partial counts
are summed per pair. Before that, a parity bitmap of each set (about a bit per
shingle) gives a lower bound on how much two sets differ; only sets that may link
are read in full.

* Documents with equal sets are one set from the start, so a text copied a
  million times costs as much as one.
* Parts are looked up by their first shingles, of which frequent ones come last,
  so a line that a third of all documents share is seldom looked up. Only this
  depends on the bounded table of frequent shingles; any choice gives the same links.
* Equal parts are chained, not paired, and linked pairs are reduced to their
  components inside the task that finds them.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onboardkit.llm.components import component_roots, connected_components, star_links
from onboardkit.llm.keyfilter import key_filter, may_contain
from onboardkit.llm.scratch import Scratch
from onboardkit.llm.textscan import SMALL_SLICE_BYTES, Words, mix, scan_words, shingle_sets
from onboardkit.llm.workers import frugal

SHINGLE_WORDS = 5
SIMILARITY_PCT = 75
#: Most frequent shingles that get a place at the end of the order (6 MB to each task).
FREQUENT_SHINGLES = 1 << 19
#: Times that a shingle must occur in one window of texts to count as frequent.
FREQUENT_IN_WINDOW = 2
#: Shingles after which a window of texts ends.
WINDOW_SHINGLES = 4_000_000
#: Least mean number of a set's shingles in a fragment; the most is twice as many.
PART_SHINGLES = 16
#: Different parts with a shingle in common that are compared pair by pair. With
#: more of them, all are taken for candidates, which costs time but loses nothing.
LISTED_PARTS = 4096
#: Most sets in a block; a larger candidate group is compared block by block.
BLOCK_SETS = 512
#: Shingles of the order that are counted at once when two blocks meet.
FRAGMENT_SHINGLES = 4096


def _set_ids(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """An id for each set: equal sets have equal ids."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams))])
    return mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64))


def _sets(texts: pa.Array, size: int) -> Iterator[tuple[Words, np.ndarray, np.ndarray, np.ndarray]]:
    for words in scan_words(texts, size=SMALL_SLICE_BYTES):
        grams, bounds = shingle_sets(words, size)
        yield words, grams, bounds, _set_ids(grams, bounds)


def _take(grams: np.ndarray, bounds: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sets that ``keep`` selects."""
    counts = np.diff(bounds)
    return grams[np.repeat(keep, counts)], np.concatenate([[0], np.cumsum(counts[keep])])


def _first_seen(ids: np.ndarray, seen: set[int]) -> np.ndarray:
    """Marks ids that were not seen before, and remembers them."""
    new = np.zeros(len(ids), bool)
    for k, i in enumerate(ids.tolist()):
        if i not in seen:
            seen.add(i)
            new[k] = True
    return new


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _parity_bits(grams: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A bitmap per set: bit ``k`` is the parity of the shingles that hash to ``k``.

    It has one to two bits per shingle, a power of two and 64 at least, so that
    a longer bitmap folds onto a shorter one.
    """
    counts = np.diff(bounds)
    sizes = 1 << np.maximum(np.ceil(np.log2(np.maximum(counts, 1))).astype(np.int64), 6)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    slots = (grams & (np.repeat(sizes, counts) - 1).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(slots + np.repeat(starts[:-1], counts), minlength=starts[-1]) & 1
    data = np.packbits(odd.astype(np.uint8), bitorder="little")
    return pa.Array.from_buffers(pa.binary(), len(counts), [
        None, pa.py_buffer((starts // 8).astype(np.int32)), pa.py_buffer(data)])


def describe_sets(docs: DataFrame, size: int) -> DataFrame:
    """One row per document with its set, and rows for shingles frequent in a window.

    Document rows have ``gram`` null: ``doc_id, n_shingles, set_id`` (null for an
    empty set) and ``bits``. The others have ``gram, seen``.
    """
    schema = "doc_id long, n_shingles long, set_id long, bits binary, gram long, seen long"
    names = [field.split()[0] for field in schema.split(", ")]

    def frequent(window: list[np.ndarray]) -> pa.RecordBatch:
        grams = np.sort(np.concatenate(window)) if window else np.zeros(0, np.uint64)
        starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])[:len(grams)])
        seen = np.diff(np.append(starts, len(grams)))
        often = seen >= FREQUENT_IN_WINDOW
        none = pa.nulls(int(often.sum()), pa.int64())
        return pa.RecordBatch.from_arrays(
            [none, none, none, pa.nulls(len(none), pa.binary()), _long(grams[starts[often]]), pa.array(seen[often])], names)

    @frugal
    def run(batches):
        window, held, seen = [], 0, set()
        for batch in batches:
            for words, grams, bounds, ids in _sets(batch["text"], size):
                counts = np.diff(bounds)
                none = pa.nulls(len(ids), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(words.row, len(ids)), pa.array(counts),
                     pa.array(ids.view(np.int64), mask=counts == 0),
                     _parity_bits(grams, bounds), none, none], names)
                window.append(_take(grams, bounds, _first_seen(ids, seen))[0])
                held += len(window[-1])
                if held >= WINDOW_SHINGLES:
                    yield frequent(window)
                    window, held, seen = [], 0, set()
        yield frequent(window)

    return docs.mapInArrow(run, schema)


def _prefix_mask(grams: np.ndarray, bounds: np.ndarray, pct: int, frequent: np.ndarray,
                 places: np.ndarray, frequent_bits: np.ndarray) -> np.ndarray:
    """Marks the first shingles of each set, one of which any similar set must share."""
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    maybe = np.flatnonzero(may_contain(frequent_bits, grams))
    at = np.minimum(np.searchsorted(frequent, grams[maybe]), max(len(frequent) - 1, 0))
    hit = frequent[at] == grams[maybe] if len(frequent) else np.zeros(len(maybe), bool)
    late, place = maybe[hit], places[at[hit]] if len(frequent) else maybe[hit]
    light = np.ones(len(grams), np.int64)
    light[late] = 0
    before = np.concatenate([[0], np.cumsum(light)])
    rank = before[:-1] - before[bounds[:-1]][text]
    order = np.lexsort((place, text[late]))
    late = late[order]
    owner = text[late]
    first = np.searchsorted(owner, owner)
    lights = before[bounds[1:]] - before[bounds[:-1]]
    rank[late] = lights[owner] + np.arange(len(late)) - first
    prefix = counts - -(-counts * pct // 100) + 1
    return rank < prefix[text]


def _parts(grams: np.ndarray, bounds: np.ndarray, pct: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Cut each set into its parts by fragment, for each number of fragments that it needs.

    Fragments are ranges of the shingles' hashes. Sets of linking sizes must meet
    in the same fragments, so a set whose smaller partners have half as many
    fragments is cut that way too. Yields the shingles, the bounds of the parts,
    the number of the set for each part, and the logarithm of the number of fragments.
    """
    counts = np.diff(bounds)
    level = np.maximum(np.floor(np.log2(np.maximum(counts, 1) / PART_SHINGLES)), 0).astype(np.int64)
    least = np.maximum(np.floor(np.log2(np.maximum(-(-counts * pct // 100), 1) / PART_SHINGLES)), 0).astype(np.int64)
    for cut in range(int(least.min(initial=0)), int(level.max(initial=0)) + 1):
        keep = (least <= cut) & (cut <= level)
        some, held = _take(grams, bounds, keep)
        if len(some) == 0:
            continue
        owner = np.repeat(np.flatnonzero(keep), np.diff(held))
        fragment = some >> np.uint64(64 - cut) if cut else np.zeros(len(some), np.uint64)
        starts = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (fragment[1:] != fragment[:-1])]))
        yield some, np.append(starts, len(some)), owner[starts], cut


def near_parts(gram: np.ndarray, size: np.ndarray, parity: np.ndarray, pct: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join rows with the same shingle whose parts may be similar enough.

    Rows are sorted by shingle and size. The bits of two parts differ in at most as
    many places as the parts do in shingles. Pairs that earlier links already join
    are mostly left out. A size of 0 stands for a part that may be like any other.
    """
    known = np.arange(len(gram))
    at, step, left, right = known, 0, [known[:0]], [known[:0]]
    while len(at):
        step += 1
        at = at[at + step < len(gram)]
        a, b = size[at], size[at + step]
        going = (gram[at] == gram[at + step]) & ((a == 0) | (a * 100 >= b * pct))
        at, a, b = at[going], a[going], b[going]
        room = a + b - 2 * -(-(a + b) * pct // (100 + pct))
        near = (a == 0) | (np.bitwise_count(parity[at] ^ parity[at + step]) <= room)
        one = at[near & (known[at] != known[at + step])]
        left.append(one)
        right.append(one + step)
        known[one + step] = np.minimum(known[one], known[one + step])
    return np.concatenate(left), np.concatenate(right)


def _candidate_links(docs: DataFrame, described: DataFrame, size: int, pct: int) -> DataFrame:
    """Links between sets whose parts in some fragment may be similar enough."""
    top = (described.where("gram is not null").groupBy("gram").agg(F.sum("seen").alias("seen"))
           .orderBy(F.desc("seen"), "gram").limit(FREQUENT_SHINGLES).toArrow())
    frequent = top["gram"].to_numpy().view(np.uint64)
    order = np.argsort(frequent)
    frequent, places = frequent[order], (len(order) - order).astype(np.int32)
    bits = np.zeros(1 << 16, np.uint64)
    np.bitwise_or.at(bits, (frequent >> np.uint64(48)).astype(np.int64),
                     np.uint64(1) << ((frequent >> np.uint64(42)) & np.uint64(63)))
    shared = docs.sparkSession.sparkContext.broadcast((frequent, places, bits))

    @frugal
    def first_shingles(batches):
        seen: set[int] = set()
        for batch in batches:
            for _, grams, bounds, ids in _sets(batch["text"], size):
                new = _first_seen(ids, seen)
                for some, parts, owner, cut in _parts(*_take(grams, bounds, new), pct):
                    counts = np.diff(parts)
                    mask = _prefix_mask(some, parts, pct, *shared.value)
                    parity = np.bitwise_xor.reduceat(np.uint64(1) << (some & np.uint64(63)), parts[:-1])
                    yield pa.RecordBatch.from_arrays(
                        [_long(some[mask] + np.uint64(cut)), pa.array(np.repeat(counts, counts)[mask].astype(np.int32)),
                         _long(np.repeat(parity, counts)[mask]), _long(np.repeat(ids[new][owner], counts)[mask])],
                        ["gram", "n", "parity", "set_id"])
            seen = set() if len(seen) > 1_000_000 else seen

    @frugal
    def listed(batches):
        rows = [np.zeros(0, np.int64)] * 4
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                rows = [np.concatenate([held, batch[k].to_numpy().astype(np.int64)]) for k, held in enumerate(rows)]
            gram, n, parity, ids = rows
            equal = (gram[1:] == gram[:-1]) & (n[1:] == n[:-1]) & (parity[1:] == parity[:-1])
            links = [np.stack([ids[:-1][equal], ids[1:][equal]])]
            gram, n, parity, ids = (column[np.insert(~equal, 0, True)[:len(ids)]] for column in rows)
            done = len(gram) if batch is None else int(np.searchsorted(gram, gram[-1:]).sum())
            a, b = near_parts(gram[:done], n[:done], parity[:done].view(np.uint64), pct)
            links.append(np.stack([ids[a], ids[b]]))
            rows = [column[done:] for column in (gram, n, parity, ids)]
            if len(rows[0]) > LISTED_PARTS:
                links.append(np.stack([rows[3][:-1], rows[3][1:]]))
                rows = [column[-1:].copy() for column in rows]
                rows[1][0] = 0
            pairs = np.concatenate(links, axis=1)
            pairs = np.unique(pairs[:, pairs[0] != pairs[1]], axis=1)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, star_links(*pairs))), ["a", "b"])

    return (docs.mapInArrow(first_shingles, "gram long, n int, parity long, set_id long")
            .repartition("gram").sortWithinPartitions("gram", "n", "parity", "set_id")
            .mapInArrow(listed, "a long, b long"))


def overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every set of ``a`` with every set of ``b``.

    Only shingles in two sets or more can add to an overlap. Their order is cut
    into fragments; each fragment's partial counts are added to the pairs' sums.
    """
    sets = a if a is b else a + b
    grams = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    same = grams[1:] == grams[:-1]
    shared = np.append(same, False) | np.insert(same, 0, False)
    grams, owner = grams[shared], owner[shared]
    column = np.cumsum(np.concatenate([[0], grams[1:] != grams[:-1]]))[:len(grams)]
    total = np.zeros((len(a), len(b)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, FRAGMENT_SHINGLES):
        low, high = np.searchsorted(column, [start, start + FRAGMENT_SHINGLES])
        has = np.zeros((len(sets), min(FRAGMENT_SHINGLES, int(column[high - 1]) + 1 - start)), np.float32)
        has[owner[low:high], column[low:high] - start] = 1
        total += has[:len(a)] @ has[len(sets) - len(b):].T
    return total.astype(np.int64)


def may_link(a: list[np.ndarray], sizes_a: np.ndarray, b: list[np.ndarray],
             sizes_b: np.ndarray, pct: int) -> np.ndarray:
    """Pairs of sets that may be similar enough, judged by their parity bitmaps.

    Bitmaps differ in at most as many bits as the sets differ in shingles, so a
    pair that is ruled out can't link.
    """
    total = sizes_a[:, None] + sizes_b[None]
    room = total - 2 * -(-total * pct // (100 + pct))
    near = np.minimum(sizes_a[:, None], sizes_b[None]) * 100 >= np.maximum(sizes_a[:, None], sizes_b[None]) * pct
    lengths_a, lengths_b = (np.array([len(x) for x in side]) for side in (a, b))
    for m in np.unique(lengths_a):
        for n in np.unique(lengths_b):
            rows, columns = np.flatnonzero(lengths_a == m), np.flatnonzero(lengths_b == n)
            if not near[np.ix_(rows, columns)].any():
                continue
            width = min(m, n)
            left, right = (np.bitwise_xor.reduce(np.stack([side[k] for k in at]).reshape(len(at), -1, width), axis=1)
                           for side, at in ((a, rows), (b, columns)))
            for k, row in enumerate(rows):
                differ = np.bitwise_count(left[k] ^ right).sum(axis=1, dtype=np.int64)
                near[row, columns] &= differ <= room[row, columns]
    return near


def _similar(a: list[np.ndarray], sizes_a: np.ndarray, b: list[np.ndarray],
             sizes_b: np.ndarray, pct: int) -> np.ndarray:
    """Pairs of sets that are similar enough, judged by their shingles."""
    common = overlaps(a, b)
    return common * 100 >= (sizes_a[:, None] + sizes_b[None] - common) * pct


def _compare_groups(sets: DataFrame, groups: DataFrame, pct: int, test) -> DataFrame:
    """Join sets of the same group that pass ``test``, directly or through others.

    ``sets`` has ``set_id, n`` and the ``words`` that the test reads; ``groups``
    has ``set_id, n, label``. Returns ``node, label`` for sets that link: a set and
    one that it is joined to. ``whole`` tells that the group was compared at once,
    so that the label already stands for the component.
    """
    def run(table: pa.Table) -> pa.Table:
        ids = table["set_id"].to_numpy()
        sizes = table["n"].to_numpy().astype(np.int64)
        words = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["words"]]
        right = table["side"].to_numpy() == 1
        if right.any() and not right.all():
            left, right = np.flatnonzero(~right), np.flatnonzero(right)
            found = test([words[k] for k in left], sizes[left], [words[k] for k in right], sizes[right], pct)
            linked = np.zeros((len(ids), len(ids)), bool)
            linked[np.ix_(left, right)] = found
            linked[np.ix_(right, left)] = found.T
        else:
            linked = test(words, sizes, words, sizes, pct)
        roots = component_roots(linked)
        some = np.isin(roots, roots[roots != np.arange(len(roots))])
        whole = np.full(int(some.sum()), table["low"].null_count == len(ids))
        return pa.table({"node": ids[some], "label": ids[roots[some]], "whole": whole})

    return (_blocks(groups, pct).join(sets, "set_id").groupBy("label", "low", "high")
            .applyInArrow(run, "node long, label long, whole boolean"))


def _blocks(members: DataFrame, pct: int) -> DataFrame:
    """Give each set of a candidate group the block pairs in which it is compared.

    A group of at most ``BLOCK_SETS`` sets is one block. In a larger one, sets
    are first classed by size, so that links join sets of the same class or of
    neighbouring ones, and each class is dealt into blocks by hash.
    """
    step = float(np.log(100 / pct)) if pct < 100 else 1.0
    classed = members.withColumn("class", F.floor(F.log(F.col("n").cast("double")) / step + 1e-9))
    sizes = classed.groupBy("label", "class").agg(F.count("*").alias("held"))
    groups = sizes.groupBy("label").agg(F.sum("held").alias("size"))
    large = (sizes.join(groups.where(F.col("size") > BLOCK_SETS), "label")
             .withColumn("parts", F.ceil(F.col("held") / BLOCK_SETS)).select("label", "class", "parts"))
    near = large.select("label", F.explode(F.array(*[F.col("class") + k for k in (-1, 0, 1)])).alias("class"),
                        F.struct(F.col("class").alias("class"), "parts").alias("other"))
    near = near.groupBy("label", "class").agg(F.collect_list("other").alias("others"))
    plan = large.join(near, ["label", "class"])
    part = F.pmod(F.xxhash64("set_id"), F.col("parts"))
    partners = F.flatten(F.transform("others", lambda o: F.transform(
        F.sequence(F.lit(0).cast("long"), o["parts"] - 1),
        lambda p: F.struct(o["class"].alias("class"), p.alias("part")))))
    own = F.struct(F.col("class").alias("class"), F.col("part").alias("part"))
    pair = F.explode_outer("partners").alias("other")
    dealt = (classed.join(plan, ["label", "class"], "left").withColumn("part", part)
             .withColumn("partners", partners).select("set_id", "label", own.alias("own"), pair))
    return dealt.select(
        "set_id", "label",
        F.when(F.col("other").isNotNull(), F.least("own", "other")).alias("low"),
        F.when(F.col("other").isNotNull(), F.greatest("own", "other")).alias("high"),
        F.coalesce((F.col("own") > F.col("other")).cast("int"), F.lit(0)).alias("side"))


def link_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity_pct: int = SIMILARITY_PCT,
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents that are joined by chains of similar shingle sets.

    Words are runs of anything but space and \\t to \\r, with A-Z in lower case.
    A document with fewer words than a shingle has its whole sequence as its one
    shingle. Two documents link when ``100 * common >= similarity_pct * union``.

    Returns one row per input row: ``doc_id`` (the id column's value),
    ``n_shingles`` and ``component_id``, the smallest id reachable by links, the
    document's own included. A null or blank text has no shingles and links with
    nothing, nor does it make an equal text its copy. Repeated rows are copies of
    each other. A null id stays null and is never a component's id unless all its
    members' ids are null. Other columns are ignored.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "jaccard-join")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    described = scratch.save(describe_sets(docs, shingle_words))
    sets = described.where("gram is null").select("doc_id", "n_shingles", "set_id")

    unique = (described.where("set_id is not null").dropDuplicates(["set_id"])
              .select("set_id", F.col("n_shingles").alias("n"), F.col("bits").alias("words")))
    def merged(found: DataFrame) -> DataFrame:
        found = scratch.save(found)
        parts = found.where("not whole").select(F.col("label").alias("a"), F.col("node").alias("b"))
        return found.where("whole").select("node", "label").union(connected_components(parts, scratch))

    def described_groups(labels: DataFrame) -> DataFrame:
        return scratch.save(unique.join(labels.withColumnRenamed("node", "set_id"), "set_id"))

    sharing = described_groups(connected_components(
        _candidate_links(docs, described, shingle_words, similarity_pct), scratch))
    groups = described_groups(merged(_compare_groups(
        sharing.select("set_id", "n", "words"), sharing.select("set_id", "n", "label"), similarity_pct, may_link)))
    groups = groups.select("set_id", "n", "label")
    wanted = spark.sparkContext.broadcast(key_filter(groups, "set_id"))

    @frugal
    def whole_sets(batches):
        seen: set[int] = set()
        for batch in batches:
            for _, grams, bounds, ids in _sets(batch["text"], shingle_words):
                keep = may_contain(wanted.value, ids) & (np.diff(bounds) > 0)
                keep[keep] = _first_seen(ids[keep], seen)
                grams, bounds = _take(grams, bounds, keep)
                words = pa.Array.from_buffers(pa.binary(), int(keep.sum()), [
                    None, pa.py_buffer((bounds * 8).astype(np.int32)), pa.py_buffer(grams)])
                yield pa.RecordBatch.from_arrays(
                    [_long(ids[keep]), pa.array(np.diff(bounds)), words], ["set_id", "n", "words"])

    whole = docs.mapInArrow(whole_sets, "set_id long, n long, words binary").dropDuplicates(["set_id"])
    labels = merged(_compare_groups(whole, groups, similarity_pct, _similar))

    own = sets.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    named = own.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "label", F.coalesce("label", "set_id"))
    least = named.groupBy("label").agg(F.min("first_id").alias("component_id"))
    named = named.join(least, "label").select("set_id", "component_id")
    return sets.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one row of each group of near copies, the one with the smallest id.

    Returns the kept rows with all their columns. Rows without an id are kept only
    where no near copy has one; of rows repeated with the same id one stays.
    Documents without words all stay.
    """
    numbered = Scratch(docs.sparkSession, "near-copies").save(
        docs.select(F.struct("*").alias("whole"), F.monotonically_increasing_id().alias("number")))
    name = F.col("whole")[id_col]
    groups = link_components(numbered.select("number", F.col("whole")[text_col].alias("text")), "number").select(
        F.col("doc_id").alias("number"), "component_id")
    order = F.struct(name.isNull().alias("unnamed"), name.alias("id"), "number")
    kept = (numbered.select("number", order.alias("order")).join(groups, "number")
            .groupBy("component_id").agg(F.min("order").alias("order")).select("order.number"))
    return numbered.join(kept, "number", "left_semi").select("whole.*")
