"""Conversation trie, linked vectors and dataset manifest against plain versions.

Conversations, documents and vectors in this file are made up.
"""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from logmetrics.llm import conversation_trie, dataset_manifest, vector_duplicates


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


# Conversation trie

def plain_trie(conversations):
    """(smallest member, depth, parent's smallest, members, children, leaves, saved, ends) per node."""
    members, kids, leaves, saved, ends = (defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int),
                                          defaultdict(list))
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode())
            kids[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), kids[n], leaves[n], saved[n],
                   digest(",".join(map(str, ends[n])))) for n, m in members.items())


def trie_rows(frame):
    return sorted(tuple(-1 if v is None else v for v in row) for row in frame.collect())


def talk(conversations):
    return [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def branching_talk(seed, n):
    r, made = random.Random(seed), {}
    for conv in range(n):
        start = list(made[r.randrange(conv)]) if conv and r.random() < 0.8 else []
        start = start[:r.randrange(len(start) + 1)]
        made[conv] = start + [(r.choice("ua"), r.choice(["yes", "né", "", "go on"])) for _ in range(r.randrange(1, 9))]
    return made


@pytest.mark.parametrize("options", [{}, {"least_shared": 3, "band": 4, "queue_limit": 2}])
def test_trie_equals_plain_version(spark, monkeypatch, options):
    monkeypatch.setattr(conversation_trie, "_RUN", 3)
    made = branching_talk(3, 60)
    rows = spark.createDataFrame(talk(made), "conv_id bigint, turn int, role string, text string")
    turns = conversation_trie.ordered_turns(rows).withColumnRenamed("position", "depth")
    got = conversation_trie.prefix_trie(turns, rows.select("conv_id").distinct(), **options)
    assert trie_rows(got) == plain_trie(made)


def test_trie_orders_odd_turns_and_keeps_conversations_without_turns(spark):
    rows = spark.createDataFrame([(1, None, "user", None, 7), (1, 2, None, "b", 7), (1, 2, None, "a", 7), (4, 0, "user", "", 7),
                                  (4, 1, "", "a", 7), (4, 1, "", "a", 7)],
                                 "conv_id bigint, turn int, role string, text string, depth int")
    turns = conversation_trie.ordered_turns(rows).withColumnRenamed("position", "depth")
    everyone = spark.createDataFrame([(1,), (4,), (9,)], "conv_id bigint")
    got = trie_rows(conversation_trie.prefix_trie(turns, everyone))
    assert got == plain_trie({1: [("user", ""), ("", "a"), ("", "b")], 4: [("user", ""), ("", "a"), ("", "a")], 9: []})
    nothing = conversation_trie.prefix_trie(turns.limit(0), everyone.limit(0))
    assert nothing.columns[0] == "conv_id" and nothing.collect() == []


def test_branches_take_the_opening_of_the_shared_conversation(spark):
    made = {5: [("u", "a"), ("u", "b")], 6: [("u", "x"), ("u", "y"), ("u", "z"), ("u", "w")], 12: [("u", "q")],
            13: [("u", str(i)) for i in range(5)]}
    rows = spark.createDataFrame(talk(made), "conv_id bigint, turn int, role string, text string")
    turns, ids = conversation_trie.branched(conversation_trie.ordered_turns(rows), F.lit(3).cast("bigint"), 3, 5)
    got = trie_rows(conversation_trie.prefix_trie(turns, ids))
    assert got == plain_trie({5: made[5], 6: [*made[5], ("u", "w")], 12: [], 13: made[13][3:]})


def test_queue_returns_smallest_first_across_spilled_runs():
    r, queue, plain, out = random.Random(1), conversation_trie.SpillingQueue(limit=5), [], []
    for _ in range(400):
        if plain and r.random() < 0.4:
            assert queue.first() == min(plain)
            plain.remove(queue.pop())
        else:
            item = (r.randrange(50), r.randrange(9))
            plain.append(item)
            queue.push(item)
    while queue.first():
        out.append(queue.pop())
    assert out == sorted(plain)


# Linked vectors

def plain_links(rows, cosine=0.98):
    """vec_id: (links, smallest vec_id of the group), comparing all rows."""
    usable = [i for i, (_, v, label) in enumerate(rows)
              if label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    near = {i: [j for j in usable if j != i and rows[i][2] == rows[j][2] and len(rows[i][1]) == len(rows[j][1])
                and np.dot(rows[i][1], rows[j][1]) / np.linalg.norm(rows[i][1]) / np.linalg.norm(rows[j][1]) >= cosine]
            for i in usable}
    out = []
    for i, (vec_id, _, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            todo = [j for k in todo for j in near.get(k, []) if j not in seen and not seen.add(j)]
        out.append((vec_id, len(near.get(i, [])), min(rows[j][0] for j in seen)))
    return sorted(out)


def vector_rows():
    r = np.random.default_rng(4)
    centres = r.normal(size=(40, 32))
    rows = [(i, (centres[i % 40] + r.normal(size=32) * 0.1 * (i % 3)).astype(np.float32).tolist(), int(i % 40 % 3))
            for i in range(400)]
    rows += [(1000 + i, rows[7][1], rows[7][2]) for i in range(30)]  # exact copies
    rows += [(2000, rows[7][1], None), (2001, None, 1), (2002, [0.0] * 32, 1), (2003, [float("nan")] * 32, 1),
             (2004, [None] * 32, 1), (2005, [], 1), (2006, [1e30, 1e-3], 1), (2007, [1e-30, 0.0], 1),
             (2008, [float("inf"), 1.0], 1), (2009, rows[7][1], 77)]
    return rows


def test_vector_groups_equal_comparing_all_pairs(spark):
    rows = vector_rows()
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    got = sorted(map(tuple, vector_duplicates.vector_groups(frame).collect()))
    assert got == plain_links(rows)
    assert vector_duplicates.vector_groups(frame.limit(0)).collect() == []


def test_long_lists_are_searched_whole(spark):
    r = np.random.default_rng(5)
    centre = r.normal(size=16)
    v = (centre + r.normal(size=(90, 16)) * 0.08).astype(np.float32)
    frame = spark.createDataFrame([(0, i, 1, x.tolist()) for i, x in enumerate(v)],
                                  "family bigint, node bigint, copies bigint, v array<float>")
    sums = vector_duplicates.similar_vectors(frame, piece=20).groupBy("node").agg(F.sum("links").alias("n"))
    unit = v / np.linalg.norm(v.astype(float), axis=1)[:, None]
    exact = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    assert {row.node: row.n for row in sums.collect()} == {i: n for i, n in enumerate(exact) if n}


def test_pairs_at_the_threshold_share_enough_reference_points():
    r = np.random.default_rng(6)
    x, u = r.normal(size=(2, 2000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    u -= (u * x).sum(axis=1)[:, None] * x
    u /= np.linalg.norm(u, axis=1)[:, None]
    y = 0.98 * x + (1 - 0.98 ** 2) ** 0.5 * u
    for count in (64, vector_duplicates.MAX_POINTS):
        a, b = (vector_duplicates.nearest_points(v, count) for v in (x, y))
        shared = (a[:, :, None] == b[:, None, :]).sum(axis=(1, 2))
        assert (shared >= vector_duplicates.SHARED).mean() > 0.97


# Dataset manifest

def plain_levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def plain_path(levels, i):
    """(sibling or None, whether it stands before) from a node up to the root."""
    out = []
    for level in levels[:-1]:
        out.append((level[i ^ 1] if i ^ 1 < len(level) else None, i % 2 == 1))
        i //= 2
    return out


def plain_manifest(rows, n_chars_shown):
    def leaf(row, n_chars):
        values = (row[0], row[2], row[1], n_chars, row[4])
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])

    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0] or 0, leaf(row, row[3]), leaf(row, n_chars_shown(row)), row[0]))
    names = sorted(groups, key=lambda k: (k is not None, (k or "").encode()))
    trees = [plain_levels([r[2] for r in sorted(groups[k], key=lambda r: r[:3])]) for k in names]
    top = plain_levels([t[-1][0] for t in trees])
    out = []
    for g, name in enumerate(names):
        for i, row in enumerate(sorted(groups[name], key=lambda r: r[:3])):
            path, end = plain_path(trees[g], i) + plain_path(top, g), row[3]
            for sibling, before in path:
                end = digest(end) if sibling is None else digest(sibling, end) if before else digest(end, sibling)
            out.append((row[4], row[2], trees[g][-1][0], top[-1][0], digest(*[s for s, _ in path if s]), end,
                        end == top[-1][0]))
    return sorted(out, key=repr)


@pytest.mark.parametrize("band", [2, 10])
def test_manifest_equals_plain_version(spark, band):
    r = random.Random(8)
    langs = [None, "", "de", "é", "zz", "\U0001f600"]
    rows = [(i, r.choice(langs[:4]), r.choice([None, "web"]), r.choice([None, i]), r.choice([None, "", "tëxt " * 9]))
            for i in range(150)] + [(900, "zz", None, 4, "alone"), (901, "\U0001f600", None, 4, "a"),
                                    (None, "de", None, None, None), (5, "de", "web", 1, "twice"), (5, "de", "web", 1, "twice")]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, source string, n_chars int, text string")
    changed = F.when(F.col("doc_id") % 3 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    got = dataset_manifest.manifest(docs, {"n_chars": changed}, band)
    assert sorted(map(tuple, got.collect()), key=repr) == plain_manifest(
        rows, lambda row: row[3] + 1 if row[0] is not None and row[0] % 3 == 0 and row[3] is not None else row[3])


def test_manifest_of_few_rows(spark):
    docs = spark.createDataFrame([(1, "en", "web", 2, "hi", "x", "y")],
                                 "doc_id bigint, lang string, source string, n_chars int, text string, lo string, tree string")
    only, = dataset_manifest.manifest(docs).collect()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.verified
    assert only.proof_sha256 == digest()
    assert dataset_manifest.manifest(docs.limit(0)).collect() == []
