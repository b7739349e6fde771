"""Components against union-find in plain Python."""

from __future__ import annotations

import random

from borrowlens.llm.components import components


def test_hubs_chains_and_random_links(spark):
    pick = random.Random(3)
    links = [(0, i) for i in range(1, 3000)] + [(i, i + 1) for i in range(5000, 5200)] + [(9000, 3000 - 1)]
    links += [(pick.randrange(10_000, 12_000), pick.randrange(10_000, 12_000)) for _ in range(1500)] + [(7, 7), (20_000, 20_000)]
    parent: dict[int, int] = {}

    def root(i: int) -> int:
        while parent.setdefault(i, i) != i:
            i = parent[i]
        return i

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    want = {i: root(i) for a, b in links if a != b for i in (a, b)}
    pick.shuffle(links)
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == want and len(got) == len(want)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
