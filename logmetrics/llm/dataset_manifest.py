"""A Merkle manifest of a dataset, with a proof for every row.

Each group of rows (a language) is a tree over its leaves in key order, and
the groups' roots are the leaves of one more tree, whose root stands for the
whole dataset. A node is labelled with the interval of leaf ranks it covers:
ancestors contain it, and what its parent covers beyond it are its siblings.

Nodes are worked on in bands of ``BAND`` levels. A band falls into blocks of
at most 2^``BAND`` nodes under one node of the next band, so each block is
one small task input at any size of the dataset. Going up, blocks become the
next band's nodes; going down, a join on the block that contains a node
attaches the siblings of its ancestors. Work and shuffles stay in
proportion to the rows: only block tops travel with their proofs.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmetrics.llm.common import stored, workers_find_package
from logmetrics.operators.ranking import with_positions
from logmetrics.sources import read_table

BAND = 10
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# A node: its tree, the interval of leaf ranks [lo, hi) it covers, the tree's leaf count, and its digest.
NODE = "tree bigint, lo bigint, hi bigint, leaves bigint, digest string"
# The path of a node: the digests of its siblings from its own level upwards, and on which side each stands.
PATH = "siblings array<string>, sides array<string>"


def joined_digest(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(fields: dict[str, Column]) -> Column:
    """The digest of a row: each value as UTF-8 length, colon and text, or '-' where it is null."""
    texts = [value.cast("string") for value in fields.values()]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def levels_of(lo: np.ndarray, hi: np.ndarray, digests: list[str], leaves: int, width: int, band: int) -> list:
    """The levels of one block as lists of (lo, hi, digest), from its nodes up to its top.

    Nodes of ``width`` leaf ranks pair up ``band`` times, or until one node
    covers all ``leaves``. A node without a partner is hashed alone.
    """
    levels = [list(zip(lo.tolist(), hi.tolist(), digests))]
    for _ in range(band):
        nodes = levels[-1]
        if width >= leaves:
            break
        width *= 2
        above: dict[int, list] = {}
        for node in nodes:
            above.setdefault(node[0] // width, []).append(node)
        levels.append([(run[0][0], run[-1][1], joined_digest([n[2] for n in run])) for run in above.values()])
    return levels


def _block_top(width: int, band: int):
    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("lo")
        leaves = block["leaves"][0].as_py()
        (lo, hi, digest), = levels_of(block["lo"].to_numpy(), block["hi"].to_numpy(), block["digest"].to_pylist(),
                                      leaves, width, band)[-1]
        return pa.table({"tree": block["tree"][:1], "lo": [lo], "hi": [hi], "leaves": [leaves], "digest": [digest]})
    return run


def block_paths(lo: np.ndarray, hi: np.ndarray, digests: list[str], leaves: int, width: int, band: int,
                siblings: list[str], sides: list[str]) -> tuple[list, list]:
    """The paths of a block's nodes, given the path of the block's top.

    Siblings are what the parent's interval covers beyond the node's own.
    """
    below: dict[tuple, tuple] = {}
    levels = levels_of(lo, hi, digests, leaves, width, band)
    below[levels[-1][0][:2], len(levels) - 1] = (siblings, sides)
    for depth in range(len(levels) - 1, 0, -1):
        children = iter(levels[depth - 1])
        for parent_lo, parent_hi, _ in levels[depth]:
            up = below[(parent_lo, parent_hi), depth]
            run = [next(children)]
            while run[-1][1] < parent_hi:
                run.append(next(children))
            for child in run:
                others = [(n[2], "l" if n[1] <= child[0] else "r") for n in run if n is not child]
                below[child[:2], depth - 1] = ([d for d, _ in others] + up[0],
                                               ["".join(s for _, s in others) or "-"] + up[1])
    paths = [below[(a, b), 0] for a, b in zip(lo.tolist(), hi.tolist())]
    return [p[0] for p in paths], [p[1] for p in paths]


def _attach(width: int, band: int, finish):
    """For cogrouped nodes and tops of one block: the nodes with what ``finish`` makes of their paths."""
    def run(block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("lo")
        above = (top["siblings"][0].as_py(), top["sides"][0].as_py()) if top.num_rows else ([], [])
        siblings, sides = block_paths(
            block["lo"].to_numpy(), block["hi"].to_numpy(), block["digest"].to_pylist(),
            block["leaves"][0].as_py(), width, band, *above)
        return finish(block, siblings, sides)
    return run


def _with_paths(block: pa.Table, siblings: list, sides: list) -> pa.Table:
    strings = pa.list_(pa.string())
    return block.drop_columns(["block"]).append_column("siblings", pa.array(siblings, strings)).append_column(
        "sides", pa.array(sides, strings))


def folded(digest: str, siblings: list[str], sides: list[str]) -> str:
    """The root that a leaf's digest and the digests of its siblings lead to."""
    rest = iter(siblings)
    for level in sides:
        others = [next(rest) for _ in level if level != "-"]
        left = level.count("l")
        digest = joined_digest([*others[:left], digest, *others[left:]])
    return digest


def merkle_trees(leaves: DataFrame, band: int = BAND) -> tuple[DataFrame, list[DataFrame]]:
    """The roots (NODE) of all trees, and the nodes of each band, leaves first.

    ``leaves`` has the columns of NODE, each leaf covering one rank from 0 on.
    """
    workers_find_package(leaves.sparkSession)
    bands, width = [leaves], 1
    roots = leaves.where("leaves = 1").select(*_names(NODE))
    while True:
        block = F.shiftright("lo", band * len(bands))
        open_nodes = bands[-1].where(F.col("leaves") > width)
        tops = stored(open_nodes.select(*_names(NODE), block.alias("block")).groupBy("tree", "block").applyInArrow(
            _block_top(width, band), NODE), "manifest_nodes")
        width <<= band
        roots = roots.unionByName(tops.where(F.col("leaves") <= width))
        if tops.where(F.col("leaves") > width).isEmpty():
            return roots, bands
        bands.append(tops)


def _names(fields: str) -> list[str]:
    return [field.split()[0] for field in fields.split(", ")]


def attach_paths(bands: list[DataFrame], above: DataFrame, finish, result: str, band: int = BAND) -> DataFrame:
    """``finish(block, siblings, sides)`` over all leaves, each with its path to the last root.

    ``above`` gives each tree's root its own path (tree, siblings, sides):
    that of a leaf in the tree above, or empty lists.
    """
    tops = None
    for level in range(len(bands) - 1, -1, -1):
        width = 1 << (band * level)
        block = F.shiftright("lo", band * (level + 1)).alias("block")
        nodes = bands[level].where(F.col("leaves") > width) if level else bands[level]
        ends = above.join(nodes.where(F.col("leaves") <= width << band).select("tree").distinct(), "tree").select(
            "tree", F.lit(0).cast("bigint").alias("block"), *_names(PATH))
        if tops is not None:
            # A node of the band above covers one whole block, which its first rank names.
            ends = ends.unionByName(tops.select("tree", block, *_names(PATH)))
        last = level == 0
        tops = nodes.select("*", block).groupBy("tree", "block").cogroup(ends.groupBy("tree", "block")).applyInArrow(
            _attach(width, band, finish if last else _with_paths), result if last else f"{NODE}, {PATH}")
        if not last:
            tops = stored(tops, "manifest_paths")
    return tops


def _proofs(root: str):
    """Rows with their proof's digest and the root that their presented digest folds to."""
    def run(block: pa.Table, siblings: list, sides: list) -> pa.Table:
        shown = block["shown"].to_pylist()
        ends = [folded(d, s, t) for d, s, t in zip(shown, siblings, sides)]
        return pa.table({"doc_id": block["doc_id"], "leaf": block["digest"], "tree": block["tree"],
                         "proof_sha256": [joined_digest(s) for s in siblings], "folded_root": ends,
                         "verified": [e == root for e in ends]})
    return run


def manifest(docs: DataFrame, shown: dict[str, Column] | None = None, band: int = BAND) -> DataFrame:
    """Leaf, subroot, root and verification of every row of ``docs``.

    One tree per ``lang`` (null is one too), its leaves in the order of
    doc_id (null first; ties by digest). ``shown`` replaces columns by what a
    reader presents for checking; rows verify when this leads to the root.
    Null values are marked as such in the digest, so a null text differs from
    an empty one. Repeated rows are leaves of their own. Without rows there
    is no root and the result is empty.
    """
    original = {c: F.col(c) for c in FIELDS}
    changed = F.lit(False)
    for column, value in (shown or {}).items():
        changed = changed | ~value.eqNullSafe(F.col(column))
    digests = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "lang",
                          leaf_digest(original).alias("digest"),
                          F.when(changed, leaf_digest(original | (shown or {}))).alias("other"))
    ranked = with_positions(digests, [F.col("doc_id").asc_nulls_first(), "digest"], ["lang"], kind="bigint")
    languages = with_positions(ranked.groupBy("lang").agg(F.count(F.lit(1)).alias("leaves")),
                               [F.col("lang").asc_nulls_first()], name="tree", kind="bigint")
    languages = stored(languages, "manifest_trees")
    named = languages.withColumnRenamed("lang", "_lang")
    leaves = stored(ranked.join(named, F.col("lang").eqNullSafe(F.col("_lang"))).select(
        "tree", (F.col("position") - 1).alias("lo"), F.col("position").alias("hi"), "leaves", "digest", "doc_id",
        F.coalesce("other", "digest").alias("shown")), "manifest_leaves")
    subroots, bands = merkle_trees(leaves, band)
    subroots = stored(subroots.select("tree", "digest"), "manifest_subroots")
    count = subroots.count()
    crown = subroots.select(F.lit(0).cast("bigint").alias("tree"), (F.col("tree") - 1).alias("lo"),
                            F.col("tree").alias("hi"), F.lit(count).cast("bigint").alias("leaves"), "digest")
    roots, crown_bands = merkle_trees(crown, band)
    top = roots.first()
    root = top["digest"] if top else ""
    nothing = F.array().cast("array<string>")
    ground = docs.sparkSession.range(1).select(
        F.lit(0).cast("bigint").alias("tree"), nothing.alias("siblings"), nothing.alias("sides"))
    above = attach_paths(crown_bands, ground, _with_paths, f"{NODE}, {PATH}", band)
    above = stored(above.select(F.col("hi").alias("tree"), *_names(PATH)), "manifest_crown")
    proofs = attach_paths(bands, above, _proofs(root), "doc_id bigint, leaf string, tree bigint, "
                          "proof_sha256 string, folded_root string, verified boolean", band)
    return proofs.join(subroots.withColumnRenamed("digest", "subroot"), "tree").select(
        "doc_id", "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root", "verified")


def tamper_check(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which some character counts are off by one.

    The changed rows are those whose id has a CRC-32 divisible by 7; where
    the count is null, nothing changes and the row still verifies.
    """
    docs = read_table(spark, folder, "documents").select(*FIELDS)
    hit = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    return manifest(docs, {"n_chars": F.when(hit, F.col("n_chars").cast("bigint") + 1).otherwise(F.col("n_chars"))})
