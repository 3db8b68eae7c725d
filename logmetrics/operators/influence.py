"""The influence of linked nodes: how much of a random walk each of them sees.

Influence is in proportion to 1 plus all that reaches a node over paths of
one, two and more links, each link passing on a share ``damping`` of what its
source has. Nodes without links hand theirs to all alike, which changes the
scale and nothing else, so it is left out until the end. What still travels
shrinks with every step, and its sum bounds the error of every node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmetrics.operators.ranking import with_positions
from logmetrics.session import run_folder


def influence(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-7) -> DataFrame:
    """(node, influence) for every row of ``nodes`` (node, each once).

    ``links`` has (source, target, n) with at least one link each and no
    node linked to itself; a source's influence is dealt by its shares of n.
    Influence sums to 1, and its relative error is at most twice
    ``tolerance``. Steps are written to the shared folder one by one, so a
    lost executor repeats one step at most. Graphs without cycles need as many
    steps as their longest path has links.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and less than 1")
    spark, base = nodes.sparkSession, run_folder(nodes.sparkSession, "influence")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.schema(df.schema).parquet(f"{base}/{name}")

    numbered = stored(with_positions(nodes.select("node"), ["node"], name="id", kind="bigint"), "nodes")
    totals = links.groupBy("source").agg(F.sum("n").alias("total"))
    ids = [numbered.select(F.col("id").alias(short), F.col("node").alias(name)) for short, name in (("s", "source"), ("t", "target"))]
    shares = stored(links.join(totals, "source").join(ids[0], "source").join(ids[1], "target").select(
        "s", "t", (F.col("n") / F.col("total") * damping).alias("share")), "shares")

    travelling = stored(numbered.select("id", F.lit(1.0).alias("amount")), "steps/step=0")
    step = 0
    while True:
        step += 1
        moved = travelling.join(shares, F.col("id") == F.col("s")).groupBy(F.col("t").alias("id")).agg(
            F.sum(F.col("amount") * F.col("share")).alias("amount"))
        travelling = stored(moved, f"steps/step={step}")
        # All later steps together carry at most this step's sum times damping / (1 - damping).
        left = travelling.agg(F.coalesce(F.sum("amount"), F.lit(0.0))).first()[0]
        if left * damping <= tolerance * (1 - damping):
            break
    seen = stored(spark.read.schema(travelling.schema).parquet(f"{base}/steps").groupBy("id").agg(
        F.sum("amount").alias("amount")), "seen")
    total = seen.agg(F.sum("amount")).first()[0]
    return seen.join(numbered, "id").select("node", (F.col("amount") / F.lit(total)).alias("influence"))
