"""Connected components of chains, stars and random graphs."""

from __future__ import annotations

import random

import pytest

from onboardkit.llm import components
from onboardkit.llm.scratch import Scratch


@pytest.mark.parametrize("last_round", [0, 10_000])
def test_labels_stand_for_components(spark, monkeypatch, last_round):
    monkeypatch.setattr(components, "LAST_ROUND_LINKS", last_round)
    chosen = random.Random(1)
    links = [(k, k + 1) for k in range(60)] + [(1000, 1000 + k) for k in range(50)]
    links += [(chosen.randrange(2000, 2080), chosen.randrange(2000, 2080)) for _ in range(60)]
    links += [(5, 5), (1, 0), (None, 3), (-7, -9)]
    groups = {node: {node} for link in links[:-2] + links[-1:] for node in link}
    for a, b in links:
        if a is not None and groups[a] is not groups[b]:
            groups[a] |= groups[b]
            for node in groups[b]:
                groups[node] = groups[a]
    found = {r["node"]: r["label"] for r in components.connected_components(
        spark.createDataFrame(links, "a long, b long"), Scratch(spark, "test")).collect()}
    assert set(found) == {node for node, group in groups.items() if len(group) > 1}
    assert all(found[node] in groups[node] and found[node] == found[min(groups[node])] for node in found)


def test_no_links(spark):
    empty = spark.createDataFrame([], "a long, b long")
    assert components.connected_components(empty, Scratch(spark, "test")).count() == 0
