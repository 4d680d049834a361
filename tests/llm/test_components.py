"""Connected components of small made-up graphs, against a search from each node."""

from __future__ import annotations

import random

import pytest

from heatcast.llm.components import components


def reached(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    smallest = {}
    for node in sorted(x for x in near if near[x] != {x}):
        waiting = [] if node in smallest else [node]
        while waiting:
            at = waiting.pop()
            if at not in smallest:
                smallest[at] = node
                waiting.extend(near[at])
    return smallest


@pytest.mark.parametrize("links", [
    [],
    [(4, 4)],
    [(i, i + 1) for i in range(40)],
    [(100, i) for i in range(-20, 20)] + [(7, 100), (200, 201), (201, 200)],
    [(random.Random(i).randrange(90), random.Random(i + 999).randrange(90)) for i in range(70)],
])
def test_each_node_gets_the_smallest_it_reaches(spark, links):
    rows = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == reached(links)
