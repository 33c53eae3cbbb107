"""Connected components against a plain union of links."""

from __future__ import annotations

import random

import numpy as np
import pytest

from keelson.llm.components import connected_components, smallest_linked


def brute(links: list[tuple[int, int]]) -> dict[int, int]:
    group = {i: i for link in links for i in link}
    for a, b in links:
        keep, drop = sorted((group[a], group[b]))
        group = {i: keep if g == drop else g for i, g in group.items()}
    return group


@pytest.fixture(scope="module")
def links() -> list[tuple[int, int]]:
    """A long chain, a star, a dense group, lone pairs and random links."""
    rng = random.Random(2)
    made = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(900, 1100)] + [(a, b) for a in range(2000, 2020) for b in range(2000, a)]
    made += [(3000 + 2 * i, 3001 + 2 * i) for i in range(50)] + [(rng.randrange(5000, 5300), rng.randrange(5000, 5300)) for _ in range(150)]
    rng.shuffle(made)
    return made + made[:20]


def test_components(spark, links):
    linked = {i for a, b in links if a != b for i in (a, b)}
    got = connected_components(spark.createDataFrame(links, "a long, b long").repartition(4)).collect()
    assert len(got) == len(linked)
    assert dict(map(tuple, got)) == {i: g for i, g in brute(links).items() if i in linked}
    assert connected_components(spark.createDataFrame([(1, 1)], "a long, b long")).collect() == []


def test_links_of_one_task(links):
    ids, groups = smallest_linked(*np.array(links).T)
    assert dict(zip(ids.tolist(), groups.tolist())) == brute(links)
