"""Recommendations from what buyers of the same items also bought.

Two items are alike by the cosine of their buyers: the number of users who
bought both, over the root of the product of their buyers. An item's score
for a user is the sum of its likeness to all items the user bought.

Common buyers are counted from baskets cut into pieces, and every pair of
pieces of one user is a row of its own, so the pairs of a user with very many
items are made in many tasks. Scores are then a product of two matrices,
users by items and items by items. It is computed in blocks of ``USERS`` users
and ``ITEMS`` items: each block adds up rows of likeness in one small array and
keeps its best items per user, so no (user, item) score is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmetrics.operators.ranking import with_positions
from logmetrics.session import run_folder

BASKET_PIECE = 256
USERS, ITEMS = 8192, 256


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def common_buyers(bought: DataFrame, piece: int = BASKET_PIECE) -> DataFrame:
    """(p, q, n): how many users bought both p and q, for p < q with at least one such user.

    ``bought`` has each (u, p) once.
    """
    sizes = bought.groupBy("u").agg(F.ceil(F.count(F.lit(1)) / piece).cast("int").alias("pieces"))
    own = F.pmod(F.xxhash64("p"), F.col("pieces")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    dealt = bought.select("u", "p").join(sizes, "u").withColumn("own", own).select("u", "p", "own", other.alias("other"))
    first = dealt.where("own <= other").select("u", F.col("own").alias("x"), F.col("other").alias("y"), "p")
    second = dealt.where("own >= other").select("u", F.col("other").alias("x"), F.col("own").alias("y"), F.col("p").alias("q"))
    # Between two different pieces every pair occurs once; within one, the order of the items decides.
    pairs = first.join(second, ["u", "x", "y"]).where("x < y or p < q")
    return pairs.groupBy(F.least("p", "q").alias("p"), F.greatest("p", "q").alias("q")).agg(
        F.count(F.lit(1)).alias("n"))


def _score_blocks(k: int, decimals: int):
    """Adds up each block's rows of likeness and yields the k best items per user.

    A row holds an item, the users of the block who bought it, and the items
    of the block that are like it; an item counts as like itself.
    """
    def finish(block: int, scores: np.ndarray, owned: np.ndarray) -> pa.RecordBatch:
        candidates = (scores > 0) & ~owned
        rounded = np.where(candidates, np.round(scores, decimals), -1.0)
        order = np.argsort(-rounded, axis=1, kind="stable")[:, :k]
        keep = np.take_along_axis(candidates, order, axis=1)
        users = np.broadcast_to(np.arange(len(scores))[:, None], order.shape)[keep]
        return pa.RecordBatch.from_arrays([
            pa.array(users + (block >> 32) * USERS), pa.array(order[keep] + (block & 0xFFFFFFFF) * ITEMS),
            pa.array(np.take_along_axis(rounded, order, axis=1)[keep])], ["u", "q", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            columns = [batch.column(i) for i in range(batch.num_columns)]
            for i in range(batch.num_rows):
                block, item = columns[0][i].as_py(), columns[1][i].as_py()
                if block != current:
                    if current is not None:
                        yield finish(current, scores, owned)
                    current, scores = block, np.zeros((USERS, ITEMS))
                    owned = np.zeros(scores.shape, dtype=bool)
                users, alike, likeness = (columns[c][i].values.to_numpy() for c in (2, 3, 4))
                scores[np.ix_(users, alike)] += likeness
                if item // ITEMS == block & 0xFFFFFFFF:
                    owned[users, item % ITEMS] = True
        if current is not None:
            yield finish(current, scores, owned)
    return run


def recommend(purchases: DataFrame, k: int = 5, user: str = "user", item: str = "product",
              decimals: int = 6) -> DataFrame:
    """(user, position, item, score): the k best items that each user has not bought.

    Repeated purchases add nothing. Scores are rounded to ``decimals`` before
    they are compared; ties go to the smaller item. Users without a candidate
    have no row. Purchases without a user or item are left out.
    """
    once = _stored(purchases.where(F.col(user).isNotNull() & F.col(item).isNotNull()).select(
        F.col(user).alias("user"), F.col(item).alias("item")).distinct(), "purchases")
    items = with_positions(once.groupBy("item").agg(F.count(F.lit(1)).alias("buyers")), ["item"], name="p").withColumn(
        "p", F.col("p") - 1)
    users = with_positions(once.select("user").distinct(), ["user"], name="u", kind="bigint").withColumn(
        "u", F.col("u") - 1)
    bought = _stored(once.join(items, "item").join(users, "user").select("u", "p"), "numbered_purchases")
    buyers = items.select("p", "buyers")
    common = common_buyers(bought).join(buyers, "p").join(buyers.toDF("q", "q_buyers"), "q").select(
        "p", "q", (F.col("n") / F.sqrt(F.col("buyers") * F.col("q_buyers"))).alias("likeness"))
    common = _stored(common, "common_buyers")
    alike = common.unionByName(common.select(F.col("q").alias("p"), F.col("p").alias("q"), "likeness")).unionByName(
        buyers.select("p", F.col("p").alias("q"), F.lit(1.0).alias("likeness")))
    rows = alike.groupBy("p", F.floor(F.col("q") / ITEMS).alias("slab")).agg(
        F.collect_list(F.struct((F.col("q") % ITEMS).cast("int").alias("q"), "likeness")).alias("row"))
    baskets = bought.groupBy("p", F.floor(F.col("u") / USERS).alias("group")).agg(
        F.collect_list((F.col("u") % USERS).cast("int")).alias("users"))
    blocks = baskets.join(rows, "p").select(
        F.shiftleft("group", 32).bitwiseOR(F.col("slab")).alias("block"), F.col("p").cast("bigint"), "users",
        F.col("row.q").alias("alike"), F.col("row.likeness").alias("likeness"))
    best = blocks.repartition("block").sortWithinPartitions("block", "p").mapInArrow(
        _score_blocks(k, decimals), "u bigint, q bigint, score double")
    order = Window.partitionBy("u").orderBy(F.col("score").desc(), "q")
    top = best.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return top.join(users, "u").join(items.select(F.col("p").alias("q"), "item"), "q").select(
        F.col("user").alias(user), "position", F.col("item").alias(item), "score")
