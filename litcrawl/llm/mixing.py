"""Mixing sources to target weights by Sainte-Laguë apportionment.

The highest-quotient rule of Sainte-Laguë turns the target words into a whole
number of words for every source.  The words of each source form one stream in
a seeded order, cut into blocks whose length suits the source and dealt over
shards.  The same rule splits a source's words over its shards, and a seeded
choice picks blocks until they are reached, cutting the last one, so a small
source gets its share beside a huge one.  No word is taken more than twice, and
a document gives the words it has in taken blocks.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Mapping, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litcrawl.llm.workers import map_batches

ORDER_BUCKETS = 1024
# Words; shorter blocks would leave texts in shreds.
SHORTEST_BLOCK = 64


def target_words(sizes: Mapping[str | None, int], weights: Mapping[str | None, float],
                 share: float, max_repeats: float = 2.0) -> dict[str | None, float]:
    """Words wanted of each source: ``share`` of all words, by weight.

    A source gives at most ``max_repeats`` times its size.  What it cannot give
    goes to the others by their weights, until none is above its limit.
    """
    left = share * sum(sizes.values())
    targets: dict[str | None, float] = {}
    free = dict(weights)
    while free:
        total = sum(free.values())
        full = [s for s in free if left * free[s] > max_repeats * sizes[s] * total]
        if not full:
            return targets | {s: left * w / total for s, w in free.items()}
        for s in full:
            targets[s] = max_repeats * sizes[s]
            del free[s]
        left = share * sum(sizes.values()) - sum(targets.values())
    return targets


def sainte_lague(votes: Sequence[float], limits: Sequence[int], seats: int) -> list[int]:
    """Deal ``seats`` to parties by the highest quotients votes / (2 * won + 1).

    No party gets more than its limit; on equal quotients the earlier party wins.
    """
    won = [0] * len(votes)
    seats = min(seats, sum(limit for vote, limit in zip(votes, limits) if vote > 0))
    total = sum(votes)
    if total > 0:  # rounding every share of somewhat fewer seats deals no seat too many
        for i, vote in enumerate(votes):
            won[i] = min(limits[i], max(0, int((seats - len(votes) / 2) * vote / total - 0.5)))
    heap = [(-vote / (2 * won[i] + 1), i) for i, vote in enumerate(votes) if vote > 0 and won[i] < limits[i]]
    heapq.heapify(heap)
    for _ in range(seats - sum(won)):
        _, i = heapq.heappop(heap)
        won[i] += 1
        if won[i] < limits[i]:
            heapq.heappush(heap, (-votes[i] / (2 * won[i] + 1), i))
    return won


def word_count(text: Column | str) -> Column:
    """Runs of characters other than ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def taken_stretches(size: int, wanted: int, blocks: int, shards: int, max_repeats: int,
                    seed: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """How often the mix takes each stretch of a source's words, ``wanted`` words in all.

    Returns where the stretches start and their copies.  Block ``b`` belongs to
    shard ``b mod shards``; the last block that a shard takes is cut to its quota.
    """
    every, rest = divmod(min(wanted, max_repeats * size), max(size, 1))
    length = max(SHORTEST_BLOCK, -(-size // blocks))
    starts = np.arange(0, size, length)
    lengths = np.minimum(length, size - starts)
    copies = np.full(len(starts), every)
    cuts = []
    of_shard = [np.arange(shard, len(starts), shards) for shard in range(min(shards, len(starts)))]
    words = [int(lengths[of].sum()) for of in of_shard]
    for shard, quota in enumerate(sainte_lague(words, words, rest)):
        order = np.random.default_rng([*seed, shard]).permutation(of_shard[shard])
        ends = np.cumsum(lengths[order])
        whole = int(np.searchsorted(ends, quota, side="right"))
        copies[order[:whole]] += 1
        part = quota - (int(ends[whole - 1]) if whole else 0)
        if part:
            copies[order[whole]] += 1
            cuts.append(int(starts[order[whole]]) + part)
    starts = np.concatenate([starts, np.array(cuts, dtype=np.int64)])
    order = np.argsort(starts)
    return starts[order], np.concatenate([copies, np.full(len(cuts), every)])[order]


def _runs(start: int, size: int, starts: np.ndarray, copies: np.ndarray) -> list[dict[str, int]]:
    """The parts of a document's words that lie in taken stretches, neighbours of equal copies joined."""
    runs: list[dict[str, int]] = []
    if not size:
        return runs
    here = slice(int(np.searchsorted(starts, start, side="right")) - 1, int(np.searchsorted(starts, start + size)))
    edges = [0, *(starts[here][1:] - start).tolist(), size]
    for first, last, times in zip(edges, edges[1:], copies[here].tolist()):
        if runs and runs[-1]["last"] == first and runs[-1]["copies"] == times:
            runs[-1]["last"] = last
        elif times:
            runs.append({"first": first, "last": last, "copies": times})
    return runs


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5.0, 2.0, 1.0), share: float = 1.5,
                max_repeats: int = 2, shards: int = 16, blocks: int = 1 << 12, seed: int = 0) -> DataFrame:
    """Decide which words of each document the mix takes, and how often.

    ``documents`` has ``doc_id``, ``text`` and ``source``.  Sources in code-point
    order, null last, weigh ``weights`` in turn, repeating.  ``blocks`` bounds the
    number of blocks of a source, so their length grows with the source.  The
    driver holds a few numbers per source; tasks choose the blocks.

    Returns ``doc_id, source, size, source_size, target, taken, runs``.  Each of
    ``runs`` is a stretch of the document's words: ``first`` (from 0), ``last``
    (exclusive) and ``copies``.  A null text has no words, so nothing is taken of
    it; repeated rows count each; an empty table gives an empty result.
    """
    sized = documents.select("doc_id", "source", word_count("text").alias("size"),
                             F.xxhash64("doc_id", F.lit(seed)).alias("place"))
    sized = sized.withColumn("bucket", F.pmod("place", F.lit(ORDER_BUCKETS)))
    per_bucket = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    sizes = {r.source: r.words for r in per_bucket.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    sizes = dict(sorted(sizes.items(), key=lambda item: (item[0] is None, item[0] or "")))
    targets = target_words(sizes, {s: float(weights[i % len(weights)]) for i, s in enumerate(sizes)}, share, max_repeats)
    wanted = dict(zip(sizes, sainte_lague([targets[s] for s in sizes], [max_repeats * size for size in sizes.values()],
                                          round(sum(targets.values())))))
    number = {source: i for i, source in enumerate(sizes)}

    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(F.col("source").alias("of"), F.col("bucket").alias("at"),
                                F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    within = (Window.partitionBy("source", "bucket").orderBy("place", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (sized.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(F.broadcast(offsets), F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("at")))
              .select("doc_id", "source", "size", (F.col("offset") + F.col("start")).alias("start")))

    def take(batches):
        @lru_cache(maxsize=256)
        def stretches(source):
            return taken_stretches(sizes[source], wanted[source], blocks, shards, max_repeats, [seed, number[source]])

        for batch in batches:
            rows = batch.to_pydict()
            runs = [_runs(start, size, *stretches(source))
                    for source, size, start in zip(rows["source"], rows["size"], rows["start"])]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("source"), batch.column("size"),
                pa.array([sizes[s] for s in rows["source"]], pa.int64()),
                pa.array([float(targets[s]) for s in rows["source"]], pa.float64()),
                pa.array([sum((r["last"] - r["first"]) * r["copies"] for r in of) for of in runs], pa.int64()),
                pa.array(runs, _RUNS)], names=["doc_id", "source", "size", "source_size", "target", "taken", "runs"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(placed, take, f"doc_id {key}, source string, size long, source_size long, target double, "
                                   "taken long, runs array<struct<first: long, last: long, copies: long>>")


_RUNS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("copies", pa.int64())]))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The texts of the mix, in the columns of ``documents``.

    A document that is taken whole keeps its text as it is; of others the taken
    runs of words stay, with the blanks that follow them.  Words taken twice come
    again in a further row.  ``n_chars``, if there, is counted anew.  Rows count
    each, whatever their ``doc_id``.  ``documents`` is read twice, with its rows in the
    same place: pass a stored table.
    """
    numbered = documents.withColumn("__row", F.monotonically_increasing_id())
    chosen = mix_sources(numbered.select(F.col("__row").alias("doc_id"), "text", "source"), **options).where("taken > 0")
    joined = numbered.join(chosen.select(F.col("doc_id").alias("__row"), F.col("runs").alias("__runs")), "__row").select(
        *documents.columns, "__runs")
    rounds = joined.withColumn("__round", F.explode(F.sequence(F.lit(1), F.array_max("__runs.copies").cast("int"))))

    def cut(batches):
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [cut_words(text, [(r["first"], r["last"]) for r in runs if r["copies"] >= copy])
                     for text, runs, copy in zip(*(batch.column(c).to_pylist() for c in ("text", "__runs", "__round")))]
            columns = batch.columns[:-2]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-2])

    out = map_batches(rounds, cut, documents.schema)
    return out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) \
        if "n_chars" in documents.columns else out


def cut_words(text: str | None, runs: Sequence[tuple[int, int]]) -> str | None:
    """The given runs of words of a text, each with the blanks up to the next word."""
    if text is None:
        return None
    starts = [m.start() for m in _WORD.finditer(text)]
    edges = [0, *starts[1:], len(text)]
    return "".join(text[edges[first]:edges[min(last, len(starts))]] for first, last in runs)


_WORD = re.compile(r"[^\x20\x09-\x0D]+")
