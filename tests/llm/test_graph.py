"""Components against a plain union-find."""

import random

from demandtree.llm.graph import connected_components


def test_random_graph(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)]
    links += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(90)]
    root = {i: i for pair in links for i in pair}
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: find(i) for i in root if any(i in pair and pair[0] != pair[1] for pair in links)}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
