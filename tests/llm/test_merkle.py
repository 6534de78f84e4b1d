"""The Merkle manifest against a tree built level by level in plain Python, on made-up rows."""

import hashlib
import random

import pytest

from litcrawl.llm import merkle


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def root_by_hand(nodes):
    while len(nodes) > 1:
        nodes = [h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_roots_and_proofs(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    rng = random.Random(levels)
    groups = ["b"] * 37 + ["a"] * 8 + ["é"] + [None] * 5
    rows = [(i, rng.choice(["", "text", None, "ä\n"]), group, "extra") for i, group in enumerate(groups)]
    rows += [rows[3], rows[3], (None, "no id", "b", "extra")]  # repeated rows are leaves too
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, root string").repartition(3)
    found = merkle.manifest(frame, ["doc_id", "text"], "lang", "doc_id").withColumns(
        {"folded": merkle.fold("leaf", "steps"), "siblings": merkle.siblings("steps")}).collect()
    leaves = {group: [h(field(r[0]), field(r[1])) for r in sorted(
        (r for r in rows if r[2] == group), key=lambda r: (r[0] is not None, r[0] or 0))] for group in set(groups)}
    subroots = {group: root_by_hand(of) for group, of in leaves.items()}
    root = root_by_hand([subroots[group] for group in (None, "a", "b", "é")])
    assert len(found) == len(rows) and {r.root for r in found} == {root}
    assert sorted(r.leaf for r in found) == sorted(leaf for of in leaves.values() for leaf in of)
    assert {r.subroot for r in found} == set(subroots.values())
    assert all(r.folded == root for r in found)
    single = next(r for r in found if r.leaf == subroots["é"])  # alone in its group: only its subroot's siblings
    assert single.siblings == [subroots["b"], h(subroots[None], subroots["a"])]


def test_changed_rows_lead_elsewhere(spark):
    frame = spark.createDataFrame([(i, f"t{i}") for i in range(9)], "id int, text string").selectExpr("*", "'x' AS kind")
    proven = merkle.manifest(frame, ["id", "text"], "kind", "id")
    assert proven.where(merkle.fold("subroot", "steps") == proven.root).count() == 0
    assert merkle.manifest(frame.limit(0), ["id"], "kind", "id").count() == 0
    one = merkle.manifest(frame.limit(1), ["id"], "kind", "id").first()
    assert one.leaf == one.subroot == one.root == h(field(0)) and one.steps == []
