"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINKS_PER_TASK = 500_000


def components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links`` (a, b): the root is the smallest
    node that links reach.

    Alternates two rewirings until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. The number of passes
    grows with the logarithm of the longest chain, and each keeps at most as many
    links as there were. Links of a well-connected node stay rows, so no task
    holds a whole neighbourhood. Self-links and nulls are ignored.
    """
    edges = _once(links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))).checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if tuple(state) == before:
            break
        before = tuple(state)
        tasks = 1 + state[0] // LINKS_PER_TASK
        both = edges.union(edges.select("b", "a"))
        edges = _to_smallest(both, both.filter("b > a"), tasks)
        edges = _to_smallest(edges, edges, tasks).coalesce(tasks).checkpoint()
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select("b", "b").distinct()).checkpoint()


def _to_smallest(neighbours: DataFrame, moved: DataFrame, tasks: int) -> DataFrame:
    """Link each ``b`` of ``moved``, and the node itself, to the smallest of the
    node's neighbours and itself. ``tasks`` keeps a short list of links from being
    spread over as many files as a long one."""
    least = neighbours.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    tied = moved.join(least, "a").select(F.col("b").alias("x"), "m").union(least.select("a", "m"))
    return _once(tied.filter("x <> m").select(F.col("x").alias("a"), F.col("m").alias("b")).coalesce(tasks))


def _once(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a", "b").agg(F.count("*").alias("n")).select("a", "b")
