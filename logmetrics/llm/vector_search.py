"""Exact top-k inner-product search with vector-approximation files.

Each dimension is divided into a few cells, and a vector's approximation is
its cell number per dimension. Scanning the approximations bounds every score
from above; exact vectors are then read in the order of their bounds until
the k-th best exact score beats all remaining bounds. Nothing is missed.

Queries and vectors are dealt into blocks, and each pair of blocks is one
unit of work, so memory per task is bounded at any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logmetrics.llm.common import stored, workers_find_package
from logmetrics.sources import read_table

CELLS = 32
QUERY_BLOCK, VECTOR_BLOCK = 1024, 8192


def best_scores(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, rows: np.ndarray,
                ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query index, vector index, score) of each query's k best vectors, ties to smaller ids.

    ``own`` and ``rows`` are row numbers; a query never meets its own row.
    """
    low = vectors.min(axis=0).astype(np.float64)
    width = np.maximum((vectors.max(axis=0) - low) / CELLS, 1e-9)
    cells = np.minimum((vectors - low) // width, CELLS - 1)
    q = queries.astype(np.float64)
    # A score is at most that of the cell's best corner; the margin covers rounding.
    bounds = (q * width) @ cells.T + (q @ low + np.maximum(q, 0) @ width)[:, None]
    bounds += 1e-6 + 1e-9 * (np.abs(q) @ np.abs(vectors).max(axis=0))[:, None]
    found = []
    for i in range(len(queries)):
        bound = np.where(rows == own[i], -np.inf, bounds[i])
        left, reach = int((bound > -np.inf).sum()), 4 * k
        while True:
            if reach >= left:
                near, rest = np.argsort(-bound)[:left], -np.inf
            else:
                split = np.argpartition(-bound, reach)
                near, rest = split[:reach], bound[split[reach]]
            exact = vectors[near] @ queries[i]
            best = np.lexsort((ids[near], -exact))[:k]
            if reach >= left or exact[best[-1]] > rest:
                break
            reach *= 4
        found.append((np.full(len(best), i), near[best], exact[best]))
    return tuple(np.concatenate(c) for c in zip(*found))


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        pair, asks, row, vec_id = (table[c].to_numpy() for c in ("pair", "asks", "row", "vec_id"))
        vectors = table["v"].combine_chunks()
        for p in np.unique(pair):
            q, v = np.flatnonzero((pair == p) & asks), np.flatnonzero((pair == p) & ~asks)
            if not len(q) or not len(v):
                continue
            a, b = (vectors.take(pa.array(x)).flatten().to_numpy().reshape(len(x), -1) for x in (q, v))
            i, j, score = best_scores(a, row[q], b, row[v], vec_id[v], k)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (row[q][i], vec_id[q][i], vec_id[v][j], score)],
                ["row", "query_id", "vec_id", "score"])
    return run


def top_k_vectors(vectors: DataFrame, asks: Column, k: int = 20) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k best partners of every query row.

    ``vectors`` has vec_id and an integer array ``v``; rows where ``asks``
    holds are queries, and all other rows are their candidates. Only vectors
    of equal length are compared. Repeated rows are rows of their own.
    """
    workers_find_package(vectors.sparkSession)
    usable = stored(vectors.select("vec_id", "v", F.coalesce(asks, F.lit(False)).alias("asks"),
                                   F.monotonically_increasing_id().alias("row")), "vectors")
    total, queries = usable.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    across, down = -(-total // VECTOR_BLOCK) or 1, -(-queries // QUERY_BLOCK) or 1

    def dealt(df: DataFrame, own: int, others: int, is_query: bool) -> DataFrame:
        mine = F.pmod(F.xxhash64("row"), F.lit(own))
        other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(others - 1).cast("bigint")))
        pair = F.struct(mine, "other") if is_query else F.struct("other", mine)
        return df.select("*", other.alias("other")).select(
            F.xxhash64(F.size("v"), pair).alias("pair"), F.lit(is_query).alias("asks"), "row", "vec_id", "v")

    work = dealt(usable.where("asks"), down, across, True).unionByName(dealt(usable, across, down, False))
    found = work.repartition(across * down, "pair").mapInArrow(
        _search(k), "row bigint, query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("row").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str, k: int = 20, every: int = 20) -> DataFrame:
    """The k best partners of each embedding whose id is divisible by ``every``.

    Components are scaled by 64 and rounded down. Rows without an id or
    vector, and vectors that are empty or hold null or non-finite components,
    take no part.
    """
    table = read_table(spark, folder, "embeddings")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = table.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & sound)
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    return top_k_vectors(usable.select(F.col("vec_id").cast("bigint"), scaled.alias("v")),
                         F.pmod("vec_id", F.lit(every)) == 0, k)
