"""Relational building blocks: first row per key, new rows, ordered top-k, gapless positions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litcrawl.session import materialize


def _as_cols(order) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def first_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Per key, the row that comes first by ``order`` (all ascending).

    ``order`` must make rows of one key distinct (append a unique column if
    needed).  Rows with a NULL key are all kept, as a database treats NULL keys
    as distinct.  The first row is found with ``min(struct(order, row))``
    grouped by key, which Spark combines map-side, so one key holding a third of
    all rows costs one row per map task in the shuffle, not one huge task.
    """
    order_cols = _as_cols(order)
    has_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)], *[F.col(c) for c in rest])
    firsts = (df.where(has_key).groupBy(*keys).agg(F.min(packed).alias("_first"))
              .select(*[F.col(c) if c in keys else F.col(f"_first.{c}").alias(c) for c in df.columns]))
    return firsts.unionByName(df.where(~has_key))


def new_rows(batch: DataFrame, existing: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` whose key is absent from ``existing`` (NULL keys pass)."""
    return batch.join(existing.select(*keys).distinct(), on=keys, how="left_anti")


def top_n(df: DataFrame, n: int | None, order: list) -> DataFrame:
    """The first ``n`` rows by ``order`` (``None``: all rows)."""
    ordered = df.orderBy(*_as_cols(order))
    return ordered if n is None else ordered.limit(n)


def top_n_per_group(df: DataFrame, group: list[str], n: int, order: list, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered 1..n in ``rank``.

    Spark plans ``row_number() <= n`` with a partial group limit before the
    shuffle, so each map task sends at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*_as_cols(order))
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def number_rows(df: DataFrame, order: list, within: Sequence[str] = (), position: str = "position",
                rows: str = "rows") -> DataFrame:
    """``df`` with each row's ``position`` by ``order`` (0, 1, 2, ... without gaps) and the number of ``rows``.

    Both are counted anew for each value of the columns ``within``, nulls forming
    a group too.  Rows that ``order`` leaves equal follow each other in any order.

    Rows are dealt out in ranges, and each range starts where the earlier ones of
    its group end, so no task sees more than its range, however large a group is.
    The sorted rows are written once and read again: pass no more columns than needed.
    """
    keys = [*within, *_as_cols(order), F.col("_tie")]
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The id holds the range's number above its lower 33 bits and counts the rows of the range in these.
    dealt = materialize(df.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(ranges, *keys)
                        .sortWithinPartitions(*keys).drop("_tie").withColumn("_id", F.monotonically_increasing_id()))
    groups = [F.col(c).alias(f"_{c}") for c in within]
    stretches = dealt.groupBy(*groups, F.shiftright("_id", 33).alias("_range")).agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    group = Window.partitionBy(*[f"_{c}" for c in within])
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = stretches.select(*[f"_{c}" for c in within], "_range", F.sum("_rows").over(group).alias(rows),
                              (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in within],
                  F.shiftright("_id", 33) == F.col("_range"))
    return dealt.join(starts, same).select(*df.columns, (F.col("_id") + F.col("_shift")).alias(position), rows)


def union_ordered(frames: list[DataFrame], order: list, position: str = "position") -> DataFrame:
    """The rows of all ``frames`` by column name, with each row's ``position`` in all of them.

    Rows of an earlier frame come before those of a later one, and those of one
    frame follow ``order``.  A column that a frame lacks is NULL there.
    """
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  [frame.withColumn("_frame", F.lit(i)) for i, frame in enumerate(frames)])
    return number_rows(both, ["_frame", *order], position=position, rows="_all").drop("_frame", "_all")
