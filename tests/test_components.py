"""Connected components against a plain union of sets."""

import random

import pytest

from snapkeep.operators.components import connected_components


def by_union(links):
    groups = {}
    for a, b in links:
        if a is None or b is None or a == b:
            continue
        merged = groups.get(a, {a}) | groups.get(b, {b})
        groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


@pytest.mark.parametrize("task_links", [1 << 20, 0])
def test_components_of_random_links_chains_and_stars(spark, task_links):
    pick = random.Random(7)
    links = [(pick.randrange(-150, 150), pick.randrange(-150, 150)) for _ in range(130)]
    links += [(1000 + k, 1001 + k) for k in range(30)] + [(2000, 2000 + k) for k in range(40)] + [(5, 5), (None, 3), links[0]]
    pick.shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long"), task_links).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == by_union(links)


@pytest.mark.parametrize("task_links", [1 << 20, 0])
def test_components_of_strings_and_of_nothing(spark, task_links):
    links = [("b", "a"), ("c", "b"), ("é", "z")]
    found = connected_components(spark.createDataFrame(links, "a string, b string"), task_links).collect()
    assert {r.node: r.component for r in found} == by_union(links)
    assert connected_components(spark.createDataFrame([], "a string, b string"), task_links).collect() == []
