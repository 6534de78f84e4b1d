"""Gapless positions of rows dealt over many tasks, against a sorted list."""

import random

from litcrawl.operators.relational import number_rows, union_ordered


def test_positions_equal_a_sorted_list(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "a", "a", "b", None]), rng.choice([None, *range(40)]), i) for i in range(3000)]
    found = number_rows(spark.createDataFrame(rows, "kind string, key int, id int").repartition(7), ["key", "id"], ["kind"]).collect()
    for kind in ("a", "b", None):
        own = sorted((r for r in rows if r[0] == kind), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        assert sorted((r.position, r.id, r.rows) for r in found if r.kind == kind) == [
            (i, r[2], len(own)) for i, r in enumerate(own)]


def test_equal_keys_and_empty_tables(spark):
    same = spark.range(500).selectExpr("1 AS key")
    assert sorted(r.position for r in number_rows(same, ["key"]).collect()) == list(range(500))
    assert number_rows(same.limit(0), ["key"]).count() == 0


def test_rows_of_earlier_frames_come_first(spark):
    frames = [spark.createDataFrame([(3, "x"), (1, "y")], "key int, name string"), spark.createDataFrame([(2,), (0,)], "key int")]
    found = union_ordered(frames, ["key"])
    assert found.columns == ["key", "name", "position"]
    assert sorted((r.position, r.key, r.name) for r in found.collect()) == [(0, 1, "y"), (1, 3, "x"), (2, 0, None), (3, 2, None)]
