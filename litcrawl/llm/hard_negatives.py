"""Hard negatives: rows of another label that score an anchor nearly as high as its positives.

Anchors form spanning trees of their shortest distances.  A row's score at an anchor
differs from that at the parent by at most the length of the edge times the norm of
the row.  So a tree is walked from its root with bounds on every row's score, and only
rows whose bounds overlap the scores wanted of an anchor are scored anew.

Anchors go to the tasks in packs of bounded size, each of which meets all rows.  Tasks
return the few best rows for each anchor, and these are ranked.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litcrawl.llm.workers import map_batches
from litcrawl.operators.relational import top_n_per_group
from litcrawl.session import materialize

PACK = 1 << 14  # anchors told to the tasks at once
TREE = 1 << 10
ROWS = 1 << 12  # scored at once
NO_SCORE = -(1 << 62)


@dataclass(frozen=True)
class Query:
    """The best rows whose score for an anchor is from ``low`` to ``high``; ``positive`` and its score go along."""

    low: int = NO_SCORE
    high: int = -NO_SCORE
    positive: int | None = None
    positive_score: int | None = None


@dataclass(frozen=True)
class Pack:
    """Anchors, the trees that connect them, and what is wanted of each."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    trees: list[list[tuple[int, int, float]]]  # anchor, depth and distance to the parent, which comes before
    queries: list[list[Query]]


def vectors_of(lists: pa.Array, scale: int, width: int | None = None) -> np.ndarray:
    """Vectors of whole numbers, each component times ``scale``, rounded down; zeros fill short ones up to ``width``."""
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    width = max(lengths, default=0) if width is None else width
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(lengths), width))
    out[row[place < width], place[place < width]] = values[place < width]
    return out


def spanning_tree(vectors: np.ndarray) -> list[tuple[int, int, float]]:
    """``(vector, depth, distance to its parent)`` of the shortest spanning tree, children behind their parent."""
    squares = (vectors * vectors).sum(axis=1)
    distance, parent = np.full(len(vectors), np.inf), np.zeros(len(vectors), dtype=np.int64)
    waiting = np.ones(len(vectors), dtype=bool)
    children: list[list[int]] = [[] for _ in vectors]
    at = 0
    for _ in range(len(vectors) - 1):
        waiting[at] = False
        found = np.sqrt(np.maximum(squares + squares[at] - 2 * vectors @ vectors[at], 0))
        nearer = waiting & (found < distance)
        distance[nearer], parent[nearer] = found[nearer], at
        at = int(np.where(waiting, distance, np.inf).argmin())
        children[parent[at]].append(at)
    order, stack = [], [(0, 0)]
    while stack:
        at, depth = stack.pop()
        order.append((at, depth, float(distance[at]) if depth else 0.0))
        stack += [(child, depth + 1) for child in children[at]]
    return order


def _best(scores: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` highest scores and their ids, of equal ones those with the smallest ids."""
    if len(scores) > most:
        kept = scores >= np.partition(scores, len(scores) - most)[len(scores) - most]
        scores, ids = scores[kept], ids[kept]
    order = np.lexsort((ids, -scores))[:most]
    return scores[order], ids[order]


def search(rows: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]], pack: Pack, other_label: bool, most: int) -> dict:
    """The ``most`` best rows for each query of each anchor, by ``(anchor, query)``, of the anchor's label or of others.

    ``rows`` come in parts of ids, labels and vectors.
    """
    found = {(a, q): (np.zeros(0), np.zeros(0, dtype=np.int64)) for a, queries in enumerate(pack.queries) for q in range(len(queries))}
    least = {(a, q): query.low for a, queries in enumerate(pack.queries) for q, query in enumerate(queries)}
    for ids, labels, vectors in rows:
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        for tree in pack.trees:
            bounds: list[tuple[np.ndarray, np.ndarray]] = []  # of the scores at the anchors that lead to this one
            for anchor, depth, distance in tree:
                del bounds[depth:]
                wanted = ((labels == pack.labels[anchor]) != other_label) & (ids != pack.ids[anchor])
                if depth:
                    reach = distance * norms * (1 + 1e-9) + 1
                    low, high = bounds[-1][0] - reach, bounds[-1][1] + reach
                    queries = pack.queries[anchor]
                    wanted &= high >= min((least[anchor, q] for q in range(len(queries))), default=np.inf)
                    wanted &= low <= max((query.high for query in queries), default=-np.inf)
                at = np.flatnonzero(wanted)
                if not depth or 2 * len(at) > len(ids):  # then all scores cost no more, and bound the children better
                    low = high = vectors @ pack.vectors[anchor]
                    scores = low[at]
                else:
                    scores = vectors[at] @ pack.vectors[anchor]
                    low[at] = high[at] = scores
                bounds.append((low, high))
                for q, query in enumerate(pack.queries[anchor]):
                    fits = (scores >= least[anchor, q]) & (scores <= query.high)
                    if fits.any():
                        before = found[anchor, q]
                        best = _best(np.concatenate([before[0], scores[fits]]), np.concatenate([before[1], ids[at[fits]]]), most)
                        found[anchor, q] = best
                        if len(best[0]) == most:
                            least[anchor, q] = int(best[0][-1])
    return found


_FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def _search_all(rows: DataFrame, pack: Pack, other_label: bool, most: int, scale: int) -> DataFrame:
    """The ``most`` best rows for each query, ranked over all tasks."""
    def parts(batches) -> Iterator[tuple]:
        for whole in batches:
            for start in range(0, len(whole), ROWS):
                batch = whole.slice(start, ROWS)
                yield (batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(zero_copy_only=False),
                       vectors_of(batch.column("embedding"), scale, pack.vectors.shape[1]))

    def run(batches):
        for (anchor, q), (scores, ids) in search(parts(batches), pack, other_label, most).items():
            if len(ids):
                query = pack.queries[anchor][q]
                same = [pa.array([value] * len(ids), pa.int64()) for value in (pack.ids[anchor], query.positive, query.positive_score)]
                yield pa.RecordBatch.from_arrays([*same, pa.array(ids, pa.int64()), pa.array(scores.astype(np.int64))],
                                                 names=["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    found = map_batches(rows.select("vec_id", "label", "embedding"), run, _FOUND)
    return top_n_per_group(found, ["anchor_id", "positive_id"], most, [F.col("score").desc(), "vec_id"])


def _usable(rows: DataFrame) -> DataFrame:
    def odd(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
                      & ~F.exists("embedding", odd))


def mine(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80,
         scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for each anchor's positives.

    ``rows`` and ``anchors``, some of them, have ``vec_id``, ``label`` and
    ``embedding``.  Scores are inner products of the components times ``scale``,
    rounded down; they are exact up to 2**53.  Higher scores come first, then smaller
    ids.  The positives are the first rows of the anchor's label but itself, and the
    negatives of each the first of other labels that score from ``least_percent`` of
    the positive's score to all of it.

    Rows with a null, or a component that is null or not finite, take no part.
    Repeated rows each count as a candidate; of anchors with one id, one counts.
    Vectors of different lengths are compared in the components that both have.
    Where nothing fits, and for empty tables, there is no row.
    """
    rows = _usable(rows)
    anchors = materialize(_usable(anchors).select("vec_id", "label", "embedding").groupBy("vec_id").agg(
        F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*"))
    packs = -(-anchors.count() // PACK)
    found = [_mine_pack(rows, anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(packs)) == i), positives, negatives, least_percent, scale)
             for i in range(packs)]
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return reduce(DataFrame.unionByName, found) if found else rows.sparkSession.createDataFrame([], schema)


def _mine_pack(rows: DataFrame, anchors: DataFrame, positives: int, negatives: int, least_percent: int, scale: int) -> DataFrame:
    told = anchors.toArrow().combine_chunks().sort_by("label")
    ids, labels = told["vec_id"].to_numpy(), told["label"].to_numpy()
    vectors = vectors_of(pa.chunked_array(told["embedding"].chunks, told["embedding"].type).combine_chunks(), scale)
    trees = [[(start + at, depth, distance) for at, depth, distance in spanning_tree(vectors[start:start + TREE])]
             for start in range(0, len(ids), TREE)]

    def pack(queries: Sequence[list[Query]]) -> Pack:
        return Pack(ids, labels, vectors, trees, list(queries))

    place = {anchor: i for i, anchor in enumerate(ids.tolist())}
    queries: list[list[Query]] = [[] for _ in ids]
    for row in _search_all(rows, pack([[Query()]] * len(ids)), False, positives, scale).toArrow().to_pylist():
        score = row["score"]
        if score >= 0:  # no score is at most a negative one and at least a part of it
            queries[place[row["anchor_id"]]].append(Query(-(-least_percent * score // 100), score, row["vec_id"], score))
    return materialize(_search_all(rows, pack(queries), True, negatives, scale).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score")))
