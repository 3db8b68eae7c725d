"""Connected components of a large link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmetrics.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b: longs, any order).

    Rounds of contraction: every node moves to whichever of itself and its
    neighbours comes first in an order that is shuffled anew each round, then
    links between merged nodes disappear. Shuffled orders shrink even long
    chains by a constant factor a round, so rounds grow with the logarithm of
    the longest chain. Each round aggregates before it shuffles, so a node
    with very many links is no burden. ``root`` is a node of the component,
    the same for all its members. Self-links and repeated links are allowed.
    """
    edges = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    moves = []
    while not edges.isEmpty():
        order = F.xxhash64(F.lit(len(moves)), "b")
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min(F.struct(order.alias("o"), "b")).alias("m"))
        own = F.struct(F.xxhash64(F.lit(len(moves)), "a").alias("o"), F.col("a").alias("b"))
        move = stored(nearest.select(F.col("a").alias("node"), F.least("m", own)["b"].alias("to")), "moves")
        moves.append(move)
        ends = edges.join(move.select(F.col("node").alias("a"), F.col("to").alias("x")), "a").join(
            move.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
        edges = stored(ends.where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "links")
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = moves[-1].select("node", F.col("to").alias("root"))
    for move in reversed(moves[:-1]):
        later = roots.select(F.col("node").alias("to"), "root")
        roots = move.join(later, "to", "left").select("node", F.coalesce("root", "to").alias("root"))
    return roots
