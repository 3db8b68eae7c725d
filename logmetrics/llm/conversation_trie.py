"""Shared openings of conversations, as a trie of turns.

Conversations that start with the same turns share nodes, so the trie shows
how many tokens a cache of processed prefixes would save. A node is known by
a 128-bit hash of its turns, and its parent's hash follows from it, so the
trie is built by one aggregation and without walking down any conversation.

Totals over subtrees come from time-forward processing: nodes are sorted by
falling depth, and each sends its total to its parent through a priority
queue that is ordered in the same way and spills to Spark's scratch folder.
The nodes that many conversations share form the crown of the trie; what
hangs below it falls into small subtrees, which are the shards. Shards run in
parallel, and their roots then send their totals into the crown, which has
at most ``CROWN`` nodes at any size of the input.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logmetrics.llm.common import stored, text_or_empty, workers_find_package
from logmetrics.operators.ranking import with_positions
from logmetrics.sources import read_table

CROWN = 100_000
LEAST_SHARED = 100  # conversations through a node of the crown, at least
BAND = 1 << 20  # turns of one conversation that a single task works on
_RUN = 4096  # turns whose prefixes are hashed in one window
QUEUE_IN_MEMORY = 1 << 20


class SpillingQueue:
    """A priority queue of tuples that keeps at most ``limit`` of them in memory.

    When full, it writes its content to a scratch file as a sorted run. The
    file belongs to the running task; a lost task starts over without it.
    """

    def __init__(self, limit: int = QUEUE_IN_MEMORY):
        self.limit, self.recent, self.runs = limit, [], []

    def push(self, item: tuple) -> None:
        heapq.heappush(self.recent, item)
        if len(self.recent) >= self.limit:
            run = _on_disk(sorted(self.recent))
            heapq.heappush(self.runs, (next(run), len(self.runs), run))
            self.recent = []

    def first(self) -> tuple | None:
        heads = [h for h in (self.recent[0] if self.recent else None, self.runs[0][0] if self.runs else None) if h]
        return min(heads, default=None)

    def pop(self) -> tuple:
        if not self.runs or (self.recent and self.recent[0] <= self.runs[0][0]):
            return heapq.heappop(self.recent)
        item, number, run = self.runs[0]
        following = next(run, None)
        if following:
            heapq.heapreplace(self.runs, (following, number, run))
        else:
            heapq.heappop(self.runs)
        return item


def _on_disk(items: list[tuple], at_once: int = 4096) -> Iterator[tuple]:
    scratch = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    with tempfile.TemporaryFile(dir=scratch) as file:
        for i in range(0, len(items), at_once):
            pickle.dump(items[i:i + at_once], file)
        left = len(items)
        items.clear()
        file.seek(0)
        while left > 0:
            part = pickle.load(file)
            left -= len(part)
            yield from part


# Nodes on their way through the queue; the last three columns hold what has arrived from other shards.
_SENT = "a bigint, b bigint, pa bigint, pb bigint, top boolean, n_children bigint, n_leaves bigint, saved bigint"


def _send_forward(queue_limit: int):
    """Subtree totals of nodes sorted by shard, falling depth and hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue(queue_limit)
        for batch in batches:
            sums = []
            for depth, a, b, up_a, up_b, top, children, leaves, saved in zip(
                    *(batch[c].to_pylist() for c in ("depth", *_names(_SENT)))):
                while (message := queue.first()) and message[:3] == (-depth, a, b):
                    queue.pop()
                    children, leaves, saved = children + 1, leaves + message[3], saved + message[4]
                leaves = leaves or 1
                if not top:
                    queue.push((1 - depth, up_a, up_b, leaves, saved))
                sums.append((children, leaves, saved))
            columns = [batch[c] for c in _names(_SENT)[:5]] + [pa.array(x, pa.int64()) for x in zip(*sums)]
            if sums:
                yield pa.RecordBatch.from_arrays(columns, _names(_SENT))
    return run


def _names(fields: str) -> list[str]:
    return [field.split()[0] for field in fields.split(", ")]


def _subtree_sums(nodes: DataFrame, arrived: DataFrame | None, queue_limit: int) -> DataFrame:
    """_SENT for ``nodes``, which have a shard and a mark on those whose parent lies outside it."""
    counts = ["n_children", "n_leaves", "saved"]
    own = (F.col("n_convs") - 1) * F.col("bytes")
    if arrived is None:
        filled = nodes.select("*", *[F.lit(0).cast("bigint").alias(c) for c in counts[:2]], own.alias("saved"))
    else:
        filled = nodes.join(arrived, ["a", "b"], "left").select(
            *nodes.columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in counts[:2]],
            (F.coalesce("saved", F.lit(0)) + own).alias("saved"))
    ordered = filled.repartition("shard").sortWithinPartitions("shard", F.col("depth").desc(), "a", "b")
    return ordered.select("depth", *_names(_SENT)).mapInArrow(_send_forward(queue_limit), _SENT)


def _arriving(sent: DataFrame) -> DataFrame:
    """What shard roots send to each parent outside their shard."""
    return sent.where("top").groupBy(F.col("pa").alias("a"), F.col("pb").alias("b")).agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """conv_id, depth, bytes, the hash (a, b) of the first ``depth`` turns, and that of one turn fewer (pa, pb).

    ``turns`` has conv_id, depth (1, 2, ...), digest and bytes. A prefix's
    hash combines those of its turns and their places by exclusive or, so
    long conversations are hashed in pieces.
    """
    own = turns.select("conv_id", "depth", "bytes", F.floor(F.col("depth") / _RUN).alias("run"), *[
        F.xxhash64(F.lit(seed), "depth", "digest").alias(name) for seed, name in enumerate(("x", "y"))])
    so_far = Window.partitionBy("conv_id", "run").orderBy("depth")
    before = Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = own.groupBy("conv_id", "run").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y")).select(
        "conv_id", "run", F.bit_xor("x").over(before).alias("x0"), F.bit_xor("y").over(before).alias("y0"))
    joined = own.withColumn("a", F.bit_xor("x").over(so_far)).withColumn("b", F.bit_xor("y").over(so_far)).join(
        runs.where("x0 is not null"), ["conv_id", "run"], "left")
    a, b = (F.col(c).bitwiseXOR(F.coalesce(c0, F.lit(0))) for c, c0 in (("a", "x0"), ("b", "y0")))
    return joined.select("conv_id", "depth", "bytes", a.alias("a"), b.alias("b"), a.bitwiseXOR(F.col("x")).alias("pa"),
                         b.bitwiseXOR(F.col("y")).alias("pb"))


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's ids, comma-joined; rows are sorted by node and id."""
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, conv in zip(*(column.to_pylist() for column in batch.columns)):
            if (a, b) == node:
                digest.update(b",%d" % conv)
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (a, b), hashlib.sha256(b"%d" % conv)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], ["a", "b", "ends_sha256"])
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], ["a", "b", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame, least_shared: int = LEAST_SHARED, band: int = BAND,
                queue_limit: int = QUEUE_IN_MEMORY) -> DataFrame:
    """One row per node of the trie; see :func:`shared_openings` for the columns.

    ``turns`` is that of :func:`turn_prefixes`; ``conversations`` lists every
    conv_id once, those without turns included. The digest of the ids that
    end at a node is sequential by nature: the ids of one node pass through
    one task as a sorted stream, of which it holds one batch at a time.
    """
    workers_find_package(turns.sparkSession)
    paths = stored(turn_prefixes(turns), "turn_prefixes")
    conversations = stored(conversations, "conversations")
    shared = paths.groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
        F.min("bytes").alias("bytes"), F.min("pa").alias("pa"), F.min("pb").alias("pb"))
    zero = F.lit(0).cast("bigint")
    root = conversations.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")).where(
        "n_convs > 0").select(zero.alias("a"), zero.alias("b"), "n_convs", "conv_id", zero.alias("depth"),
                              zero.alias("bytes"), zero.alias("pa"), zero.alias("pb"))
    nodes = stored(shared.unionByName(root), "trie_nodes")

    least = max(least_shared, paths.count() // CROWN)
    in_crown = (F.col("n_convs") >= least) | (F.col("depth") == 0)
    crown = nodes.where(in_crown)
    marks = F.broadcast(crown.select("a", "b"))
    starts = paths.join(marks, ["a", "b"], "left_anti").groupBy("conv_id").agg(
        F.min(F.struct("depth", "a", "b")).alias("start"))
    below = stored(nodes.where(~in_crown).join(starts, "conv_id").select(
        "a", "b", "pa", "pb", "depth", "n_convs", "bytes", F.floor(F.col("depth") / band).alias("band"),
        F.xxhash64("start.a", "start.b").alias("shard"),
        ((F.col("depth") == F.col("start.depth")) | (F.col("depth") % band == 0)).alias("top")), "trie_shards")
    sums, arrived = [], None
    for step in range(below.agg(F.max("band")).first()[0] or 0, -1, -1):
        sent = stored(_subtree_sums(below.where(F.col("band") == step), arrived, queue_limit), "subtree_sums")
        sums.append(sent)
        leaving = _arriving(sent)
        arrived = leaving if arrived is None else leaving.unionByName(arrived).groupBy("a", "b").agg(
            *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved")])
    one_shard = crown.select("*", zero.alias("shard"), (F.col("depth") == 0).alias("top"))
    sums.append(_subtree_sums(one_shard, arrived, queue_limit))
    totals = sums[0]
    for part in sums[1:]:
        totals = totals.unionByName(part)

    last = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("last"))
    ends = conversations.join(last, "conv_id", "left").select(
        F.coalesce("last.a", zero).alias("a"), F.coalesce("last.b", zero).alias("b"), "conv_id")
    digests = ends.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(
        _hash_ids, "a bigint, b bigint, ends_sha256 string")

    # Only parents in the crown can have very many children, and the crown is small enough to broadcast.
    children = nodes.where("depth > 0").select("a", "b", "pa", "pb")
    parents = nodes.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent_conv_id"))
    crown_parents = F.broadcast(crown.select(
        F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent_conv_id")))
    parent_ids = children.join(crown_parents, ["pa", "pb"]).unionByName(
        children.join(crown_parents, ["pa", "pb"], "left_anti").join(parents, ["pa", "pb"]))
    return nodes.select("a", "b", "conv_id", "depth", "n_convs").join(
        totals.select("a", "b", "n_children", "n_leaves", "saved"), ["a", "b"]).join(
        parent_ids.select("a", "b", "parent_conv_id"), ["a", "b"], "left").join(digests, ["a", "b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, position (from 1), digest and bytes of every turn.

    Turns are ordered by number, null first, and equal numbers by role and
    text. A null role or text counts as empty. Repeated rows are turns of
    their own.
    """
    rows = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn",
                                text_or_empty("role").alias("role"), text_or_empty().alias("text"))
    placed = with_positions(rows, [F.col("turn").asc_nulls_first(), "role", "text"], ["conv_id"], kind="bigint")
    content = F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")
    return placed.select("conv_id", "position", F.sha2(content, 256).alias("digest"),
                         F.octet_length("text").cast("bigint").alias("bytes"))


def branched(turns: DataFrame, openings: Column, longest: int, family: int) -> tuple[DataFrame, DataFrame]:
    """Turns and ids of conversations that continue the opening of a shared one.

    Each conversation c takes the first turns of conversation c - c %
    ``family`` in place of as many of its own; ``openings``, at most
    ``longest``, says how many. Where the shared one is shorter or absent,
    the opening is shorter, and a conversation may end up without turns.
    """
    turns = turns.withColumn("taken", openings).withColumn("base", F.col("conv_id") - F.col("conv_id") % family)
    ids = turns.select("conv_id", "taken", "base").distinct()
    shared = turns.where((F.col("conv_id") == F.col("base")) & (F.col("position") <= longest)).select(
        "base", "position", "digest", "bytes")
    taken = ids.join(shared, "base").where(F.col("position") <= F.col("taken")).select(
        "conv_id", F.col("position").alias("depth"), "digest", "bytes")
    lengths = shared.groupBy("base").agg(F.count(F.lit(1)).alias("length"))
    own = turns.where(F.col("position") > F.col("taken")).join(lengths, "base", "left").select(
        "conv_id", (F.col("position") - F.col("taken") + F.least("taken", F.coalesce("length", F.lit(0)))).alias("depth"),
        "digest", "bytes")
    return taken.unionByName(own), ids.select("conv_id")


def shared_openings(spark: SparkSession, folder: str) -> DataFrame:
    """What conversations that branch off from shared openings have in common.

    The stored conversations are branched first (families of five, up to
    eight shared turns), as a service sees them when users go back and try
    again. Then, per node: the smallest conversation through it, its depth,
    the same of its parent, conversations through it, children, leaves below
    it, bytes that a prefix cache saves in its subtree, and a digest of the
    conversations that end there. An empty table has no nodes.
    """
    turns = stored(ordered_turns(read_table(spark, folder, "conversations")), "turns")
    opening = F.crc32(F.col("conv_id").cast("string")) % 9
    return prefix_trie(*branched(turns, opening, longest=8, family=5))
