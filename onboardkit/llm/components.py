"""Connected components of a graph held as a table of links."""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onboardkit.llm.scratch import Scratch

#: Links up to which one task contracts what is left, whatever there was at the start.
LAST_ROUND_LINKS = 10_000


def _canonical(links: DataFrame, a, b) -> DataFrame:
    return (links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
            .where("a < b").distinct())


def component_roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a square, symmetric link matrix, the first row of its component."""
    roots = np.full(len(linked), -1)
    for root in range(len(linked)):
        front = [root] if roots[root] < 0 else []
        roots[front] = root
        while front:
            found = np.flatnonzero(linked[front.pop()] & (roots < 0))
            roots[found] = root
            front.extend(found.tolist())
    return roots


def node_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of some links, and for each a node of its component, the same for all of them."""
    parent: dict[int, int] = {}

    def top(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        parent[top(x)] = top(y)
    nodes = list(parent)
    return np.array(nodes, np.int64), np.array([top(node) for node in nodes], np.int64)


def star_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as the given ones do, from one node of each component."""
    nodes, roots = node_roots(a, b)
    return roots[roots != nodes], nodes[roots != nodes]


def _last_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links = pa.Table.from_batches(batches, pa.schema([("a", pa.int64()), ("b", pa.int64())]))
    found = node_roots(links["a"].to_numpy(), links["b"].to_numpy())
    yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["node", "to"])


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each linked node with a node of its component.

    ``links`` has two long columns ``a`` and ``b``; loops, repeated links,
    links in both directions and nulls do no harm. Returns ``node, label``
    for nodes with a link to another node; the label is the same for all nodes
    of a component, and is one of them.

    Each round points every node at the least of itself and its neighbours, in
    an order that changes with the round, and contracts the links to those
    pointers. The number of links shrinks by a constant factor a round, on
    chains as on stars; the last few thousand are contracted at once. Neighbour minima are aggregated before the shuffle, and
    a hub's links are relabelled by a join, which adaptive execution can split.
    """
    order = random.Random(7)
    links = scratch.save(_canonical(links, F.col("a"), F.col("b")))
    pointers: list[DataFrame] = []
    while (left := links.count()) > 0:
        if left <= LAST_ROUND_LINKS:
            pointers.append(scratch.save(links.coalesce(1).mapInArrow(_last_round, "node long, to long")))
            break
        salt = F.lit(order.getrandbits(62))
        both = links.select(F.col("a").alias("node"), F.col("b").alias("to")).union(
            links.select(F.col("b").alias("node"), F.col("a").alias("to")))
        least = both.groupBy("node").agg(F.min(F.col("to").bitwiseXOR(salt)).alias("to"))
        least = scratch.save(least.select(
            "node", F.least("to", F.col("node").bitwiseXOR(salt)).bitwiseXOR(salt).alias("to")))
        pointers.append(least)
        ends = (least.select(F.col("node").alias(end), F.col("to").alias(f"to_{end}")) for end in "ab")
        contracted = scratch.save(_canonical(
            links.join(next(ends), "a").join(next(ends), "b"), F.col("to_a"), F.col("to_b")))
        scratch.drop(links)
        links = contracted
    if not pointers:
        return links.select(F.col("a").alias("node"), F.col("b").alias("label"))
    scratch.drop(links)
    labels = pointers[-1].select("node", F.col("to").alias("label"))
    for step in reversed(pointers[:-1]):
        later = labels.select(F.col("node").alias("to"), "label")
        labels = step.join(later, "to", "left").select("node", F.coalesce("label", "to").alias("label"))
    labels = scratch.save(labels)
    scratch.drop(*pointers)
    return labels
