"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint has 64 bits; documents whose fingerprints differ in
few bits are linked, and linked documents form groups. Fingerprints are
made distinct first, so copies cost nothing further. Of b bit blocks, two
fingerprints that differ in at most ``radius`` bits agree on b - ``radius``;
each choice of that many blocks with their values is a shard with a BK-tree
of its own. More fingerprints get more blocks, which keeps the mean shard
small and finds the same links. A search in the tree follows only edges whose distance is within the radius
of the query's distance to the node. Shards that grow beyond ``shard_size``
fingerprints (a family of many slightly different texts) are cut into
pieces, and each pair of pieces becomes a task of its own, so nothing is
skipped.

Trees go to tasks by a shuffle on the shard, not as broadcasts: every
fingerprint then meets only trees that can hold a neighbour, and no
broadcast grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmetrics.llm.common import keeps_columns, per_text, stored, workers_find_package
from logmetrics.llm.components import connected_components
from logmetrics.sources import read_table

SHINGLE_WORDS = 4
RADIUS = 4
MEAN_SHARD = 2048  # fingerprints in a shard, if they were spread evenly
_CHUNK = 1 << 16  # shingles whose bits are counted at once


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit integer.

    A-Z is lower-cased, words are runs without white space, and every
    shingle counts as often as it occurs. A text shorter than one shingle
    hashes all its words; a text without words gives 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    digest, join = xxhash.xxh64_intdigest, b" ".join
    last = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, last, _CHUNK):
        stop = min(last, start + _CHUNK)
        hashes = np.fromiter((digest(join(words[i:i + shingle_words]), 42) for i in range(start, stop)),
                             dtype="<u8", count=stop - start)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    bits = np.packbits(ones * 2 > last, bitorder="little")
    return int(bits.view("<i8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint column of ``docs.text``; a null text counts as empty."""
    return per_text(docs, lambda texts: [fingerprint(t, shingle_words) for t in texts], "bigint")


def tree_links(group: np.ndarray, prints: np.ndarray, asks: np.ndarray, radius: int) -> tuple:
    """Index pairs (i, j) with equal group and prints within ``radius`` bits.

    Builds one BK-tree per group, all of them level by level: the first
    print of a group is its node, and the others become the node's children
    keyed by their distance to it. At each level the searches that reached
    a node compare with it and go on into the children keyed by a distance
    within the radius of their own. ``asks`` marks the prints that search.
    """
    found_i, found_j = [], []
    order = np.argsort(group, kind="stable")
    tree = np.cumsum(np.r_[0, np.diff(group[order]) != 0]) if len(order) else order
    members, member_tree = order, tree
    seekers, seeker_tree = order[asks[order]], tree[asks[order]]
    while len(members) and len(seekers):
        heads = np.flatnonzero(np.r_[True, np.diff(member_tree) != 0])
        node = members[heads]  # tree ids are 0..len(heads)-1
        gap = np.bitwise_count(prints[seekers] ^ prints[node[seeker_tree]]).astype(np.int64)
        near = (gap <= radius) & (seekers != node[seeker_tree])
        found_i.append(seekers[near])
        found_j.append(node[seeker_tree[near]])
        rest = np.ones(len(members), dtype=bool)
        rest[heads] = False
        members, parent = members[rest], member_tree[rest]
        key = parent * 65 + np.bitwise_count(prints[members] ^ prints[node[parent]])
        by_key = np.argsort(key, kind="stable")
        members, key = members[by_key], key[by_key]
        children, member_tree = np.unique(key, return_inverse=True)
        if not len(children):
            break
        # Children of the seeker's node with keys gap-radius..gap+radius are neighbours in `children`.
        low = np.searchsorted(children, seeker_tree * 65 + np.maximum(gap - radius, 0))
        high = np.searchsorted(children, seeker_tree * 65 + np.minimum(gap + radius, 64), side="right")
        count = high - low
        seekers = np.repeat(seekers, count)
        seeker_tree = np.repeat(low - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *found_i]), np.concatenate([none, *found_j])


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (member, smallest member) with the same components as (a, b)."""
    names, flat = np.unique(np.r_[a, b], return_inverse=True)
    x, y = flat[:len(a)], flat[len(a):]
    root = np.arange(len(names))
    while True:
        low = np.minimum(root[x], root[y])
        merged = root.copy()
        np.minimum.at(merged, root[x], low)
        np.minimum.at(merged, root[y], low)
        merged = merged[merged]
        merged = np.minimum(merged, merged[root])
        if np.array_equal(merged, root):
            break
        root = merged
    moved = root != np.arange(len(names))
    return names[moved], names[root[moved]]


def _search_shards(radius: int, at_once: int = 1 << 18):
    """Links of whole shards; a partition's searches run ``at_once`` prints at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        shard, part, prints = (np.concatenate([b.column(c).to_numpy() for b in held]) for c in range(3))
        order = np.argsort(shard, kind="stable")
        shard, prints, part = shard[order], prints[order].view(np.uint64), part[order]
        starts = np.flatnonzero(np.r_[True, np.diff(shard) != 0])
        cuts = [0]
        for s, e in zip(starts, np.r_[starts[1:], len(shard)]):
            if e - cuts[-1] > at_once and s > cuts[-1]:
                cuts.append(int(s))
        for lo, hi in zip(cuts, [*cuts[1:], len(shard)]):
            i, j = tree_links(shard[lo:hi], prints[lo:hi], part[lo:hi] != 1, radius)
            p = prints[lo:hi].view(np.int64)
            a, b = spanning_links(p[i], p[j])
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
    return run


def similar_fingerprints(prints: DataFrame, radius: int = RADIUS, shard_size: int = 20_000) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has a column ``print`` of distinct longs. The links span each
    group of neighbours instead of listing all its pairs.
    """
    total, blocks = prints.count(), radius + 1
    while total >> (64 * (blocks - radius) // blocks) > MEAN_SHARD and blocks < 2 * radius + 2:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in chosen)
             for chosen in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    placed = prints.select("print", F.inline(F.array(*[F.struct(
        F.lit(i).alias("block"), F.col("print").bitwiseAND(F.lit(m).cast("bigint")).alias("value"))
        for i, m in enumerate(signed)])))
    sizes = placed.groupBy("block", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    sized = placed.join(sizes, ["block", "value"]).withColumn(
        "pieces", F.ceil(F.col("n") / shard_size).cast("int"))
    piece = F.pmod(F.xxhash64("print"), F.col("pieces")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("pieces") - 1), lambda o: F.struct(
        F.least(o, F.col("piece")).alias("x"), F.greatest(o, F.col("piece")).alias("y")))
    shards = sized.withColumn("piece", piece).select("print", "piece", "block", "value", F.inline(others)).select(
        F.xxhash64("block", "value", "x", "y").alias("shard"),
        # Between two different pieces only the first one searches.
        F.when(F.col("x") == F.col("y"), 0).when(F.col("piece") == F.col("y"), 1).otherwise(2)
        .cast("int").alias("part"), "print")
    workers_find_package(prints.sparkSession)
    return shards.repartition("shard").mapInArrow(_search_shards(radius), "a bigint, b bigint").distinct()


def fingerprint_groups(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(print, root) for each fingerprint that has a neighbour within ``radius`` bits."""
    return connected_components(similar_fingerprints(prints, radius)).select(
        F.col("node").alias("print"), "root")


def near_duplicate_groups(docs: DataFrame, radius: int = RADIUS,
                          shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, print and component_id (the smallest doc_id of the group) per row of ``docs``.

    Null and empty texts share the fingerprint 0 and so form one group with
    all near it. A null doc_id never names a group unless the group has no other.
    """
    marked = stored(docs.select("doc_id", with_fingerprint(docs, shingle_words).alias("print")), "fingerprints")
    distinct = stored(marked.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    rooted = distinct.join(fingerprint_groups(distinct.select("print"), radius), "print", "left").withColumn(
        "root", F.coalesce("root", "print"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("print", "component_id")
    return marked.join(named, "print").select("doc_id", "print", "component_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the id of its group."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


@keeps_columns("doc_id", "text")
def keep_one_per_group(docs: DataFrame, radius: int = RADIUS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, columns unchanged.

    The document with the smallest doc_id stays; of repeated rows, one does.
    """
    row = F.monotonically_increasing_id()
    marked = stored(docs.select("*", with_fingerprint(docs, shingle_words).alias("_print"), row.alias("_row")),
                    "fingerprinted_documents")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), "_row"))
    distinct = stored(marked.groupBy("_print").agg(first.alias("first")).withColumnRenamed("_print", "print"),
                      "distinct_fingerprints")
    rooted = distinct.join(fingerprint_groups(distinct.select("print"), radius), "print", "left").withColumn(
        "root", F.coalesce("root", "print"))
    keepers = rooted.groupBy("root").agg(F.min("first")["_row"].alias("_row")).select("_row")
    # The texts stream past a hash table of row numbers, so they are not sorted.
    return marked.join(keepers.hint("shuffle_hash"), "_row", "left_semi").select(*[marked[c] for c in docs.columns])
