"""Connected components of a graph given as a table of edges.

Alternates the large-star and small-star edge rewrites (Kiveris et al.,
"Connected Components in MapReduce and Beyond", SoCC 2014) until the edges stop
changing.  The number of rounds grows with the logarithm of the component size,
not with its diameter.  Each round is joins and map-side-combined aggregates,
checkpointed to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as ``(a, b)`` with ``a > b``, self-loops and repeats removed."""
    return (edges.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to its smallest neighbour; edges may repeat."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
    return both.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every smaller neighbour of a node, and the node itself, to the smallest of them."""
    low = edges.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
    moved = edges.join(low, edges.a == low.u).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _canonical(moved.unionByName(low.select(F.col("u").alias("a"), F.col("m").alias("b"))))


def edge_components(edges: DataFrame, checkpoint) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (``a``, ``b``, both long).

    A component is named by its smallest node.  Runs until a round leaves the
    edges as they were, whatever number of rounds that takes.
    """
    def state(graph: DataFrame):
        return tuple(graph.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    graph = checkpoint(_canonical(edges))
    before, now = None, state(graph)
    while now != before:
        graph = checkpoint(_small_star(_large_star(graph)))
        before, now = now, state(graph)
    # what is left are stars: every other node has one edge, to its component's smallest node
    return (graph.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(graph.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))


# Article node ids start here; author ids must stay below it (MD5-drawn ids are under 2^60).
ARTICLE_ID_BASE = 1 << 62


def components(nodes: DataFrame, edges: DataFrame, checkpoint) -> DataFrame:
    """``(authorid, component, size)``: the smallest authorid reachable through
    shared articles, and the number of authors in that component.

    ``nodes`` has ``authorid``; ``edges`` has ``(pmid, authorid)``.  Articles are
    nodes too, numbered above every author id, so that a component's smallest
    node is an author.
    """
    articles = checkpoint(edges.select("pmid").distinct()
                          .withColumn("nid", F.monotonically_increasing_id() + F.lit(ARTICLE_ID_BASE)))
    graph = edges.join(articles, "pmid").select(F.col("nid").alias("a"), F.col("authorid").alias("b"))
    found = edge_components(graph, checkpoint)
    labels = (nodes.select("authorid").distinct()
              .join(found.withColumnRenamed("node", "authorid"), "authorid", "left")
              .select("authorid", F.coalesce("component", "authorid").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("authorid", "component", "size")
