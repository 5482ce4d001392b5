"""Components of random graphs against a plain union of sets."""

import random

import pytest

from ledgerstack.operators.components import connected_components


def plain(edges):
    of = {}
    for a, b in edges:
        if a is None or b is None or a == b:
            continue
        merged = of.get(a, {a}) | of.get(b, {b})
        for node in merged:
            of[node] = merged
    return {node: min(members) for node, members in of.items()}


@pytest.mark.parametrize("case", ["random", "chain", "star", "none"])
def test_components(spark, case):
    rng = random.Random(6)
    edges = {"random": [(rng.randrange(400), rng.randrange(400)) for _ in range(220)] + [(None, 1), (2, None), (3, 3)],
             "chain": [(i, i + 1) for i in range(0, 300)], "star": [(500, i) for i in range(1, 200)] * 2,
             "none": []}[case]
    rows = connected_components(spark.createDataFrame(edges, "x long, y long")).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == plain(edges)
