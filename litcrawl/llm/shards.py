"""Sharding by weighted rendezvous hashing.

Every shard draws a score for a record from the record's key and the shard's
number, and the highest score wins.  A further shard only adds one more draw,
so it takes over the records it wins and moves no other record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUMBERING_BUCKETS = 4096


def rendezvous_shard(key: Column | str, weights: Sequence[float], seed: int = 0) -> Column:
    """The shard (0 to ``len(weights) - 1``) of a key, drawn in proportion to ``weights``.

    A shard of weight 0 gets nothing.  A null key is a key like any other.
    Equal keys always share a shard.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights must not be negative, and one at least must be positive")
    key = F.col(key) if isinstance(key, str) else key
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed), F.lit(shard)), 11)
            uniform = (bits.cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))
            score = F.lit(float(weight)) / -F.log(uniform)
            draws.append(F.struct(score.alias("score"), F.lit(shard).alias("shard")))
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def assign_shards(records: DataFrame, key: str, weights: Sequence[float], seed: int = 0) -> DataFrame:
    """``records`` with ``shard`` and ``slot``, the record's gapless position in its shard from 0.

    Records are numbered in the order of a hash bucket and their key: running
    counts inside the buckets, shifted by the sizes of the buckets before, so no
    task sees a whole shard.  Repeated keys get different slots.  Existing columns
    named ``shard`` or ``slot`` are replaced; an empty table stays empty.
    """
    placed = (records.drop("shard", "slot")
              .withColumn("shard", rendezvous_shard(key, weights, seed))
              .withColumn("__bucket", F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(NUMBERING_BUCKETS))))
    sizes = placed.groupBy("shard", "__bucket").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.partitionBy("shard").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "__bucket", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    within = Window.partitionBy("shard", "__bucket").orderBy(key)
    return (placed.withColumn("__rank", F.row_number().over(within))
            .join(offsets, ["shard", "__bucket"])
            .withColumn("slot", (F.col("__offset") + F.col("__rank") - 1).cast("long"))
            .select(*[c for c in records.columns if c not in ("shard", "slot")], "shard", "slot"))
