"""Near-duplicate vectors by a pivot-permutation index.

A vector is described by its nearest reference points, in order of nearness.
Vectors that point in nearly the same direction have nearly the same nearest
reference points, so candidates come from inverted lists (reference point to
vectors) and must share several of them; the exact cosine then decides.

Reference points are random directions, the same on every worker. How often
two vectors share them depends on the angle between the two alone, not on
the data: of pairs with a cosine of exactly 0.98, more than 98% share 4 of
their 8 nearest points, and of closer pairs still more.

Two vectors that share at least ``shared`` of ``nearest`` points also share
one among the ``nearest - shared + 1`` of either that come first in numeric
order, so only these are filed. Lists longer than ``LIST_PIECE`` are cut into
pieces and each pair of pieces is compared on its own: nothing is skipped,
and memory per task is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmetrics.llm.common import stored, whole_groups, workers_find_package
from logmetrics.llm.components import connected_components
from logmetrics.llm.near_duplicates import spanning_links
from logmetrics.sources import read_table

COSINE = 0.98
NEAREST, SHARED = 8, 4
MEAN_LIST = 2048  # vectors in an inverted list, if they were spread evenly
MAX_POINTS = 4096
LIST_PIECE = 1024


@lru_cache(maxsize=4)
def reference_points(count: int, size: int) -> np.ndarray:
    """``count`` random directions for vectors of ``size`` components, one per column."""
    return np.random.default_rng(size).normal(size=(size, count)).astype(np.float32)


def nearest_points(vectors: np.ndarray, count: int, nearest: int = NEAREST) -> np.ndarray:
    """The numbers of the nearest reference points of each vector, nearest first."""
    likeness = vectors.astype(np.float32) @ reference_points(count, vectors.shape[1])
    best = np.argpartition(-likeness, nearest - 1, axis=1)[:, :nearest]
    order = np.argsort(-np.take_along_axis(likeness, best, axis=1), axis=1, kind="stable")
    return np.take_along_axis(best, order, axis=1).astype(np.int16)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The rows of a list column, all of one length, as a matrix."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _describe(count: int, nearest: int):
    """Adds the nearest reference points to batches whose last column is the vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(batch.num_columns - 1)
            sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                v = _matrix(rows.column(rows.num_columns - 1)).astype(np.float64)
                v /= np.abs(v).max(axis=1, keepdims=True)  # keeps very long and very short vectors in range
                v /= np.linalg.norm(v, axis=1, keepdims=True)
                near = pa.array(list(nearest_points(v, count, nearest)), pa.list_(pa.int16()))
                yield pa.RecordBatch.from_arrays([*rows.columns, near], [*rows.schema.names, "near"])
    return run


def linked(v: np.ndarray, w: np.ndarray, near_v: np.ndarray, near_w: np.ndarray, point: int,
           shared: int, cosine: float) -> np.ndarray:
    """Which rows of ``v`` link with which of ``w``, as a boolean matrix.

    Of the lists that hold both partners of a pair, only that of the smallest
    ``point`` reports it. Vectors have length 1; points are in numeric order.
    """
    filed = near_v.shape[1] - shared + 1
    common = np.zeros((len(v), len(w)), dtype=np.int8)
    earlier = np.zeros(common.shape, dtype=bool)
    for i in range(near_v.shape[1]):
        for j in range(near_w.shape[1]):
            same = near_v[:, i, None] == near_w[None, :, j]
            common += same
            if i < filed and j < filed:
                earlier |= same & (near_v[:, i, None] < point)
    found = (common >= shared) & ~earlier
    rows, columns = np.flatnonzero(found.any(axis=1)), np.flatnonzero(found.any(axis=0))
    if len(rows):
        found[np.ix_(rows, columns)] &= v[rows] @ w[columns].T >= cosine
    return found


def _verify(shared: int, cosine: float):
    """Links within each inverted list, as (node, partner, links) with one row per linked node."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            unit = table["unit"].to_numpy()
            starts = np.flatnonzero(np.r_[True, np.diff(unit) != 0])
            for lo, hi in zip(starts, np.r_[starts[1:], len(unit)]):
                if hi - lo < 2:
                    continue
                part = table.slice(lo, hi - lo)
                side, node, copies = (part[c].to_numpy() for c in ("side", "node", "copies"))
                v = _matrix(part["v"]).astype(np.float64)
                v /= np.abs(v).max(axis=1, keepdims=True)
                v /= np.linalg.norm(v, axis=1, keepdims=True)
                near = np.sort(_matrix(part["near"]), axis=1)
                a, b = (np.flatnonzero(side <= 1), np.flatnonzero(side != 1))  # side 0 stands on both
                pairs = linked(v[a], v[b], near[a], near[b], part["point"][0].as_py(), shared, cosine)
                if side[0] == 0:
                    pairs = np.triu(pairs, 1)
                i, j = np.nonzero(pairs)
                if not len(i):
                    continue
                links = np.zeros(len(node), dtype=np.int64)
                np.add.at(links, a[i], copies[b[j]])
                np.add.at(links, b[j], copies[a[i]])
                member, root = spanning_links(node[a[i]], node[b[j]])
                partner = node.copy()
                at = np.argsort(node)
                partner[at[np.searchsorted(node, member, sorter=at)]] = root
                hit = links > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[hit]) for x in (node, partner, links)], ["node", "partner", "links"])
    return run


def similar_vectors(vectors: DataFrame, cosine: float = COSINE, nearest: int = NEAREST,
                    shared: int = SHARED, piece: int = LIST_PIECE) -> DataFrame:
    """(node, partner, links) for distinct vectors (columns family, node, copies, v).

    Vectors link when they are of one family and length and their cosine is
    at least ``cosine``. ``links`` counts linked vectors with their copies
    and sums to the whole over a node's rows; ``partner`` spans each group of
    linked vectors instead of listing all its pairs.
    """
    total = vectors.count()
    points = 64
    while points < MAX_POINTS and total * (nearest - shared + 1) > points * MEAN_LIST:
        points *= 2
    workers_find_package(vectors.sparkSession)
    described = stored(vectors.select("family", "node", "copies", "v").mapInArrow(
        _describe(points, nearest), "family bigint, node bigint, copies bigint, v array<float>, near array<smallint>"),
        "described_vectors")
    filed = F.slice(F.array_sort("near"), 1, nearest - shared + 1)
    postings = described.select("*", F.explode(filed).alias("point"))
    lists = ["family", "point"]
    long_lists = postings.groupBy(*lists).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > piece)
    sized = postings.join(long_lists, lists, "left").withColumn(
        "pieces", F.coalesce(F.ceil(F.col("n") / piece), F.lit(1)).cast("int"))
    own = F.pmod(F.xxhash64("node"), F.col("pieces")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("pieces") - 1), lambda o: F.struct(
        F.least(o, F.col("own")).alias("x"), F.greatest(o, F.col("own")).alias("y")))
    units = sized.withColumn("own", own).select("*", F.inline(others)).select(
        F.xxhash64(*lists, "x", "y", F.size("v")).alias("unit"),
        F.when(F.col("x") == F.col("y"), 0).when(F.col("own") == F.col("x"), 1).otherwise(2).cast("int").alias("side"),
        "point", "node", "copies", "near", "v")
    return units.repartition("unit").sortWithinPartitions("unit").mapInArrow(
        _verify(shared, cosine), "node bigint, partner bigint, links bigint")


def vector_groups(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """vec_id, n_links and component_id per row of ``vectors`` (vec_id, embedding, label).

    Rows link when their labels are equal and their cosine is at least
    ``cosine``; component_id is the smallest vec_id that links lead to.
    Vectors that are null, empty or zero, or hold null or non-finite
    components, and those without a label, link with nothing. Copies of a
    vector are searched once, and repeated rows count as rows of their own.
    """
    parts = F.col("embedding")
    sound = (F.exists(parts, lambda x: x != 0)
             & F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    usable = F.coalesce(sound & F.col("label").isNotNull(), F.lit(False))
    keys = [F.when(usable, F.xxhash64(F.lit(seed), "label", "embedding")).alias(f"k{seed}") for seed in (0, 1)]
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), *keys,
                          F.xxhash64("label").alias("family"), F.col("embedding").cast("array<float>").alias("v"))
    copies = rows.where("k0 is not null").groupBy("k0", "k1").agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("family").alias("family"),
        F.first("v").alias("v"))
    distinct = stored(copies.withColumn("node", F.monotonically_increasing_id()), "distinct_vectors")
    found = stored(similar_vectors(distinct, cosine), "vector_links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("partner").alias("b")))
    nodes = distinct.select("k0", "k1", "node", "first", "copies").join(links, "node", "left").join(
        roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = nodes.groupBy("root").agg(F.min("first").alias("component_id"))
    known = nodes.join(smallest, "root").select(
        "k0", "k1", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.select("vec_id", "k0", "k1").join(known, ["k0", "k1"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near copies, its group, and whether it stays when one of a group does."""
    groups = vector_groups(read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
