"""A manifest of a dataset as a Merkle tree, from which each row can prove that it belongs.

Rows are leaves.  Those of one group, such as a language, form a tree, in which
every two neighbours have a parent that hashes their digests; the last node of a
level may have a parent of its own.  The roots of the groups form one more tree.

Levels are climbed where the rows are: a window over 1,024 consecutive nodes looks
a fixed number of rows ahead and back for the sibling of each level's nodes, and the
row of a first child takes the parent's digest.  The nodes on top, a thousandth of
the rows, go on to the next windows, so that no task sees a whole tree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litcrawl.operators.relational import number_rows
from litcrawl.session import materialize

LEVELS = 10  # that one window climbs; it holds two to the power of this many nodes


def leaf(columns: Sequence[Column | str]) -> Column:
    """The digest of a row: of each value its length in bytes and its text, ``-`` for a null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def fold(digest: Column | str, steps: Column | str) -> Column:
    """The root that a leaf's digest leads to by the siblings on its way."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(steps, start, lambda node, step: F.sha2(
        F.concat(F.coalesce(step["before"], F.lit("")), node, F.coalesce(step["after"], F.lit(""))), 256))


def siblings(steps: Column | str) -> Column:
    """The digests of the siblings, from the leaf's up to the last below the root."""
    return F.filter(F.transform(steps, lambda step: F.coalesce(step["before"], step["after"])), lambda d: d.isNotNull())


def _climb(nodes: DataFrame, levels: int) -> DataFrame:
    """Add ``steps`` for so many levels, and in each window's first row ``top``, the digest of the node above all."""
    window = Window.partitionBy("tree", "above").orderBy("position")
    nodes = nodes.withColumn("above", F.shiftright("position", levels)).withColumn("top", F.col("digest"))
    for level in range(levels):
        reach = 1 << level
        several = F.col("rows") > reach  # nodes of the tree are left on this level
        place = F.shiftright("position", level)
        node = F.col("position") % reach == 0
        second = place % 2 == 1
        nodes = nodes.withColumns({"before": F.lag("top", reach).over(window), "after": F.lead("top", reach).over(window)})
        nodes = nodes.withColumns({
            f"step{level}": F.when(several & node, F.struct(
                F.when(second, F.col("before")).alias("before"),
                F.when(~second & (F.col("position") + reach < F.col("rows")), F.col("after")).alias("after"))),
            "top": F.when(several & node & ~second, F.sha2(F.concat("top", F.coalesce("after", F.lit(""))), 256))
            .when(~several, F.col("top"))})
    # A node's sibling stands in the row of its first leaf; the leaves behind take it from there.
    so_far = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = [F.last(f"step{level}", ignorenulls=True).over(so_far).alias(f"step{level}") for level in range(levels)]
    kept = [c for c in nodes.columns if c not in ("before", "after") and not c.startswith("step")]
    return nodes.select(*kept, *steps).select(
        *kept, F.filter(F.array(*[f"step{level}" for level in range(levels)]), lambda step: step.isNotNull()).alias("steps"))


def _prove(nodes: DataFrame, largest: int, forest: bool) -> DataFrame:
    """Nodes (``tree, position, rows, digest``) with ``subroot``, ``root`` and ``steps``.

    ``largest`` is the size of the largest tree.  The roots of a ``forest`` form a tree again.
    """
    if largest <= 1 and forest:
        roots = number_rows(nodes.select("tree", "digest"), ["tree"])
        roots = _prove(roots.withColumnRenamed("tree", "name").withColumn("tree", F.lit(None).cast("string")), roots.count(), False)
        roots = roots.select("name", "root", "steps")
        return nodes.join(roots, nodes["tree"].eqNullSafe(roots["name"])).drop("name").withColumn("subroot", F.col("digest"))
    if largest <= 1:
        return nodes.withColumns({"subroot": F.col("digest"), "root": F.col("digest"),
                                  "steps": F.array().cast("array<struct<before: string, after: string>>")})
    levels = min(LEVELS, (largest - 1).bit_length())
    climbed = _climb(nodes, levels)
    width = 1 << levels
    tops = materialize(climbed.where(F.col("position") % width == 0).select(
        "tree", F.col("above").alias("position"), F.ceil(F.col("rows") / width).alias("rows"), F.col("top").alias("digest")))
    above = _prove(tops, -(-largest // width), forest).select(
        F.col("tree").alias("_tree"), F.col("position").alias("_position"), "subroot", "root", F.col("steps").alias("_steps"))
    return (climbed.join(above, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("above") == F.col("_position")))
            .withColumn("steps", F.concat("steps", "_steps")).drop("above", "top", "_tree", "_position", "_steps"))


def manifest(rows: DataFrame, columns: Sequence[str], group: str, order: str, keep: Sequence[str] = ()) -> DataFrame:
    """``order, keep..., leaf, subroot, root, steps`` of every row.

    ``leaf`` hashes ``columns``.  Within a value of ``group`` leaves ascend by
    ``order`` (nulls first), equal ones by their digest, so that repeated rows are
    leaves side by side; groups ascend by name, null first.  ``steps`` has, per
    level up to ``root``, the digest of the sibling ``before`` or ``after`` the node,
    neither for one without a sibling.  :func:`fold` leads a leaf to the root by
    them.  An empty table has no root and gives an empty result.
    """
    kept = [f"kept{i}" for i in range(len(keep))]
    leaves = materialize(rows.select(F.col(group).cast("string").alias("tree"), F.col(order).alias("key"),
                                     *map(Column.alias, map(F.col, keep), kept), leaf(columns).alias("digest")))
    placed = number_rows(leaves, ["key", "digest"], ["tree"])
    largest = placed.agg(F.max("rows")).first()[0] or 0
    return _prove(placed, largest, True).select(
        F.col("key").alias(order), *map(Column.alias, map(F.col, kept), keep), F.col("digest").alias("leaf"), "subroot", "root", "steps")
