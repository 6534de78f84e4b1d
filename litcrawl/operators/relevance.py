"""The best matches between two collections of texts by the cosine of their word weights.

Parts of the texts meet blocks of the items, each pair in a task of its own.  There
texts meet items in the words they share, never all with all.  A text's words are tried
in the order of what they can add to a score at most.  The first few give each text a
score that its best matches reach at least; words that even together can't add up to
it bring no new candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from litcrawl.operators.relational import top_n_per_group
from litcrawl.session import materialize, ship_package, task_parallelism

FIRST_WORDS = 4
ROUNDED = 1e-6  # scores are compared with six decimals
TEXTS_PER_TASK = 1 << 14
ITEMS_PER_TASK = 1 << 16
FEW = 64  # one item in so many is looked up in the lists of the words left, instead of scanning these


def unit_weights(counts: DataFrame, weights: DataFrame, key: str) -> DataFrame:
    """``key, word, weight``: occurrences (``tf``) times the word's weight, scaled to length 1 per ``key``.

    Words without a weight above 0 are left out.
    """
    weighed = counts.join(weights, "word").select(key, "word", (F.col("tf") * F.col("idf")).alias("raw")).where("raw > 0")
    lengths = weighed.groupBy(key).agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("length"))
    return weighed.join(lengths, key).select(key, "word", (F.col("raw") / F.col("length")).alias("weight"))


def _flat(table: pa.Table, vocabulary: pa.Array | None = None):
    """``vocabulary, words, weights, bounds``: words as places in the vocabulary (-1: not in it), and where each row starts."""
    words = pa.concat_arrays([chunk.flatten() for chunk in table["words"].chunks if len(chunk)])
    weights = np.concatenate([chunk.flatten().to_numpy() for chunk in table["weights"].chunks if len(chunk)])
    vocabulary = words.unique() if vocabulary is None else vocabulary
    places = pc.index_in(words, value_set=vocabulary).fill_null(-1).to_numpy()
    lengths = pc.list_value_length(table["words"]).to_numpy()
    return vocabulary, places, weights, np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def _reached(scores: np.ndarray, k: int) -> float:
    """A score that at least ``k`` items have, close to the highest such; 0 where items are few."""
    width = len(scores) // 64
    if width < k:
        return float(np.partition(scores, -k)[-k]) if len(scores) >= k else 0.0
    return float(np.partition(scores[:64 * width].reshape(64, width).max(axis=0), -k)[-k])


def _best(scores: np.ndarray, lists: list, words: np.ndarray, weights: np.ndarray, peaks: np.ndarray, k: int):
    """The ``k`` first items of a text and their scores in units of ``ROUNDED``; ``scores`` is for scratch."""
    most = weights * peaks[words]
    order = np.argsort(-most, kind="stable")
    still = np.concatenate([np.cumsum(most[order][::-1])[::-1], [0.0]])
    scores[:] = 0
    order, still = order.tolist(), still.tolist()
    for done in range(0, len(order), FIRST_WORDS):
        for i in order[done:done + FIRST_WORDS]:
            owners, shares = lists[words[i]]
            scores[owners] += weights[i] * shares
        done = min(done + FIRST_WORDS, len(order))
        least = _reached(scores, k) - still[done] - 2 * ROUNDED
        if least > 0 and FEW * np.count_nonzero(scores >= least) < len(scores):
            break
    near = np.flatnonzero(scores >= least if least > 0 else scores > 0)
    found = scores[near]
    for i in order[done:]:
        owners, shares = lists[words[i]]
        at = np.minimum(np.searchsorted(owners, near), len(owners) - 1)
        found += np.where(owners[at] == near, weights[i] * shares[at], 0.0)
    rounded = np.rint(found / ROUNDED)
    first = np.argsort(-rounded, kind="stable")[:k]
    first = first[rounded[first] > 0]
    return near[first], rounded[first]


def _match(text: str, item: str, k: int):
    """Match the texts of a part with the items of a block."""
    def match(texts: pa.Table, items: pa.Table) -> pa.Table:
        if not len(texts) or not len(items):
            return pa.table([pa.array([], texts.schema.field(text).type), pa.array([], items.schema.field(item).type),
                             pa.array([], pa.float64())], names=[text, item, "score"])
        items = items.take(pc.sort_indices(items[item]))  # so that equal scores come in the items' order
        vocabulary, words, weights, bounds = _flat(items)
        owner = np.repeat(np.arange(len(items)), np.diff(bounds))
        order = np.argsort(words, kind="stable")
        edges = np.searchsorted(words[order], np.arange(len(vocabulary) + 1)).tolist()
        lists = [(owner[order[a:b]], weights[order[a:b]]) for a, b in zip(edges, edges[1:])]
        peaks = np.array([shares.max() for _, shares in lists])
        _, words, weights, bounds = _flat(texts, vocabulary)
        scores = np.zeros(len(items))
        rows, places, found = [], [], []
        for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            known = words[a:b] >= 0
            if known.any():
                best, score = _best(scores, lists, words[a:b][known], weights[a:b][known], peaks, k)
                rows.append(np.full(len(best), row))
                places.append(best)
                found.append(score)
        rows, places, found = (np.concatenate(x or [np.zeros(0)]) for x in (rows, places, found))
        return pa.table({text: texts[text].take(pa.array(rows, pa.int64())), item: items[item].take(pa.array(places, pa.int64())),
                         "score": pa.array(found / round(1 / ROUNDED), pa.float64())})
    return match


def best_matches(texts: DataFrame, items: DataFrame, text: str, item: str, k: int) -> DataFrame:
    """``text, rank, item, score`` of the ``k`` items with the highest cosine above 0, ties to the smaller item.

    ``texts`` and ``items`` hold unit weights, as of :func:`unit_weights`.
    """
    spark = texts.sparkSession
    ship_package(spark)

    def packed(weights: DataFrame, key: str) -> DataFrame:
        return materialize(weights.groupBy(key).agg(F.collect_list(F.struct("word", "weight")).alias("of")).select(
            key, F.col("of.word").alias("words"), F.col("of.weight").alias("weights")))

    items = packed(items, item)
    texts = packed(texts.join(items.select(F.explode("words").alias("word")).distinct(), "word", "left_semi"), text)
    blocks = -(-items.count() // ITEMS_PER_TASK) or 1
    parts = max(task_parallelism(spark), -(-texts.count() // TEXTS_PER_TASK))

    def dealt(rows: DataFrame, key: str, own: str, groups: int, other: str, copies: int):
        return (rows.withColumn(own, F.pmod(F.xxhash64(key), F.lit(groups)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))
                .repartition(parts * blocks, "_part", "_block").groupBy("_part", "_block"))

    schema = StructType([texts.schema[text], items.schema[item], StructField("score", DoubleType())])
    matched = dealt(texts, text, "_part", parts, "_block", blocks).cogroup(
        dealt(items, item, "_block", blocks, "_part", parts)).applyInArrow(_match(text, item, k), schema)
    best = top_n_per_group(matched, [text], k, [F.col("score").desc(), F.col(item)])
    return best.select(text, F.col("rank").cast("int").alias("rank"), item, "score")
