"""Hard negatives against a plain search through all rows, and the tree's ranges against the rows they cover."""

import numpy as np

from ledgerstack.llm import hard_negatives as hn


def plain(rows):
    """Search by the rules, one anchor at a time, over (id, label, whole vector, anchor)."""
    out = set()
    for a_id, a_label, a, anchor in rows:
        if not anchor:
            continue
        scored = sorted((-int(a @ v), i, label) for i, label, v, _ in rows if i != a_id)
        for p, p_id, _ in [r for r in scored if r[2] == a_label][:5]:
            fit = [r for r in scored if r[2] != a_label and 50 * -p <= 100 * -r[0] <= 95 * -p][:3]
            out |= {(a_id, p_id, n + 1, i, -p, -s) for n, (s, i, _) in enumerate(fit)}
    return out


def made_rows(seed, n):
    """Made-up vectors in clusters, with many copies of one and some of differing length."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 8))
    rows = []
    for i in range(n):
        v = centres[rng.integers(12)] * rng.uniform(0.5, 1.5) + rng.normal(size=8) * 0.1
        rows.append((i, int(rng.integers(4)), centres[0] if i % 3 == 0 else v))
    return rows


def test_same_as_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hn, "LEAF_ROWS", 50)
    monkeypatch.setattr(hn, "BLOCK_VALUES", 1200)
    monkeypatch.setattr(hn, "GROUP_ANCHORS", 40)
    monkeypatch.setattr(hn.fit_tree, "__defaults__", (6, 50))
    rows = made_rows(1, 1500)
    table = [(i, label, [float(x) for x in v], i % 10 == 0, "x") for i, label, v in rows]
    odd = [(5000, None, [1.0] * 8, True, ""), (5001, 1, None, True, ""), (5002, 1, [1.0, None], True, ""),
           (5003, 1, [float("nan")] * 8, True, ""), (5004, 1, [float("inf")] * 8, True, ""), (None, 1, [1.0] * 8, True, ""),
           (5005, 2, [0.9, 0.2], True, ""), (5006, 2, [], True, "")]
    df = spark.createDataFrame(table + table[:200] + odd,
                               "id long, label int, vector array<double>, anchor boolean, score string")
    whole = [(i, label, np.floor(256 * v), i % 10 == 0) for i, label, v in rows]
    whole += [(5005, 2, np.floor(256 * np.array([0.9, 0.2] + [0] * 6)), True), (5006, 2, np.zeros(8), True)]
    got = hn.mine_hard_negatives(df).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain(whole)
    assert hn.mine_hard_negatives(df.limit(0)).count() == 0


def test_parts_outside_the_ring_are_left_out():
    vectors = np.stack([np.floor(256 * v) for _, _, v in made_rows(2, 4000)])
    longest = int((vectors ** 2).sum(axis=1).max())
    tree = hn.fit_tree(vectors[:1000], len(vectors), longest, 8, 100)
    for number, _, far, nearest in hn._deal(tree, vectors):
        for part in np.unique(nearest):
            tree.nodes[number].least[:, part] = far[nearest == part].min(axis=0)
            tree.nodes[number].most[:, part] = far[nearest == part].max(axis=0)
    leaves, anchors = hn.leaves_of(tree, vectors), vectors[::40]
    scores = anchors @ vectors.T
    high = np.sort(scores, axis=1)[:, -20]
    low = np.sort(scores, axis=1)[:, -60]
    open_leaves = hn.reachable(tree, anchors, low, high)
    for row, s, lo, hi in zip(open_leaves, scores, low, high):
        assert row[np.unique(leaves[(s >= lo) & (s <= hi)])].all()
    assert open_leaves.mean() < 0.6
