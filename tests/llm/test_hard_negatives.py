"""Hard negatives against all scores, on made-up vectors."""

import random

import numpy as np
import pytest

from litcrawl.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def by_hand(rows, anchors, positives=5, negatives=5):
    known = [(i, [int(np.floor(256 * x)) for x in v], label) for i, v, label, _ in rows
             if v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = set()
    for anchor, a, own in known:
        if anchor not in anchors:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(a, v)), i, label) for i, v, label in known if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == own][:positives]:
            fits = [r for r in ranked if r[2] != own and 80 * -score <= 100 * -r[0] <= 100 * -score][:negatives]
            found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("tree", [3, 1024])
def test_negatives_equal_all_scores(spark, monkeypatch, tree):
    monkeypatch.setattr(hard_negatives, "TREE", tree)
    rng = random.Random(tree)
    centres = [[rng.gauss(0, 1) for _ in range(4)] for _ in range(6)]
    rows = [(i, [float(np.float32(x + rng.gauss(0, 0.2))) for x in rng.choice(centres)], rng.randrange(3), "x") for i in range(400)]
    rows += [(1000 + i, rows[5][1], i % 3, "x") for i in range(30)]  # equal vectors
    rows += [(2000, None, 1, "x"), (2001, [0.1, None, 0.1, 0.1], 1, "x"), (2002, [float("nan")] * 4, 1, "x"),
             (2003, [float("inf")] * 4, 1, "x"), (2004, [0.5] * 4, None, "x"), (2005, [0.0] * 4, 1, "x")]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = hard_negatives.mine(frame, frame.where("vec_id % 20 = 0 OR vec_id > 1999")).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == by_hand(rows, {i for i, *_ in rows if i % 20 == 0 or i > 1999})


def test_bounds_leave_far_rows_unscored():
    near, far = np.full((50, 8), 100.0), np.full((50, 8), -100.0)
    tree = hard_negatives.spanning_tree(np.concatenate([near + np.arange(50)[:, None], far]))
    assert sorted(at for at, _, _ in tree) == list(range(100)) and sum(distance > 1000 for *_, distance in tree) <= 2 < len(tree)


def test_odd_tables_of_vectors(spark):
    rows = [(1, [1.0, 0.0], 0, ""), (1, [1.0, 0.0], 0, ""), (2, [1.0], 0, ""), (3, [0.9, 5.0, 7.0], 1, ""), (3, [0.9, 5.0, 7.0], 1, ""),
            (4, [], 1, "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = {tuple(r) for r in hard_negatives.mine(frame, frame.where("vec_id = 1")).collect()}
    assert found == {(1, 2, 1, 3, 65536, 58880), (1, 2, 2, 3, 65536, 58880)}
    assert hard_negatives.mine(frame, frame.limit(0)).count() == 0
    assert hard_negatives.mine(frame.limit(0), frame.limit(0)).count() == 0
