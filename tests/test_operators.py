"""Operators against brute-force answers on small made-up rows."""

import math

import pytest
from hypothesis import given, settings, HealthCheck, strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from logmetrics.operators import parse, ranges
from logmetrics.operators.ranking import rank_desc, top_k, top_n_per_group, with_positions

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _narrowest(rules, ip):
    hits = [r for r in rules if r[0] <= ip <= r[1]]
    if not hits:
        return ("unknown", None)
    best = min(hits, key=lambda r: (r[1] - r[0], -r[0], r[2], (r[3] is not None, r[3] or "")))
    return (best[2], best[3])


rule_st = st.tuples(st.integers(0, 4000), st.integers(0, 600), st.sampled_from(["p", "q", "未知"]),
                    st.sampled_from([None, "c1", "c2"])).map(lambda t: (t[0], t[0] + t[1], t[2], t[3]))


@SLOW
@given(rules=st.lists(rule_st, min_size=0, max_size=12, unique=True),
       points=st.lists(st.integers(0, 5000), min_size=1, max_size=30))
def test_lookup_takes_narrowest_rule(spark, rules, points):
    r = spark.createDataFrame(rules, "lo bigint, hi bigint, province string, city string")
    p = spark.createDataFrame([(i, x) for i, x in enumerate(points)], "id int, ip_num bigint")
    for bits in (4, 8, 16):
        index = ranges.RangeIndex.build(r, bits=bits)
        got = {row["id"]: (row["province"], row["city"]) for row in ranges.lookup(p, index).collect()}
        assert got == {i: _narrowest(rules, x) for i, x in enumerate(points)}


@SLOW
@given(rules=st.lists(rule_st, min_size=1, max_size=12, unique=True),
       points=st.lists(st.integers(0, 5000), min_size=1, max_size=30))
def test_range_join_returns_every_containing_rule(spark, rules, points):
    r = spark.createDataFrame(rules, "lo bigint, hi bigint, province string, city string")
    p = spark.createDataFrame([(i, x) for i, x in enumerate(points)], "id int, ip_num bigint")
    got = sorted((row["id"], row["lo"], row["hi"], row["province"], row["city"])
                 for row in ranges.range_join(p, r, bits=6).collect())
    want = sorted((i, *rule) for i, x in enumerate(points) for rule in rules if rule[0] <= x <= rule[1])
    assert got == want


def test_lookup_covers_address_space_ends(spark):
    r = spark.createDataFrame([(0, 0, "zero", None), (4294967295, 4294967295, "top", "c"),
                               (0, 4294967295, "all", None)], "lo bigint, hi bigint, province string, city string")
    p = spark.createDataFrame([(0,), (1,), (4294967295,)], "ip_num bigint")
    got = {row["ip_num"]: row["province"] for row in ranges.lookup(p, ranges.RangeIndex.build(r)).collect()}
    assert got == {0: "zero", 1: "all", 4294967295: "top"}


def test_lookup_plan_has_no_nested_loop_join(spark):
    r = spark.createDataFrame([(10, 20, "p", None)], "lo bigint, hi bigint, province string, city string")
    p = spark.createDataFrame([(15,)], "ip_num bigint")
    plan = ranges.lookup(p, ranges.RangeIndex.build(r))._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "HashJoin" in plan


def test_rule_parsing_rejects_bad_lines(spark):
    lines = [("9.0.0.0|9.0.0.9|150994944|150994953|Asia|X|north|port||net|7|X|XX|1.5|2.5",),
             ("9.0.0.0|9.0.0.9|150994944|150994953|Asia|X|north|port||net|7|X|XX|1.5|2.5\r",),
             ("",), ("a|b|c",), ("x|y|12a|20|a|b|p|c|d|e|f|g|h|1|2",), ("x|y|30|20|a|b|p|c|d|e|f|g|h|1|2",),
             ("x|y|5|4294967296|a|b|p|c|d|e|f|g|h|1|2",), ("x|y|5|9|a|b|p||d|e|f|g|h|1|2",)]
    parsed = parse.ip_range_table(spark.createDataFrame(lines, "line string"))
    assert sorted(tuple(r) for r in parsed.rows.collect()) == [
        (5, 9, "p", None), (150994944, 150994953, "north", "port")]
    assert parsed.rejects.count() == 5


@SLOW
@given(values=st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 5)), min_size=1, max_size=40))
def test_positions_equal_row_number(spark, values):
    df = spark.createDataFrame([(g, v, i) for i, (g, v) in enumerate(values)], "g string, v int, id int")
    order = [F.col("v").desc(), F.col("id").asc()]
    for groups in ([], ["g"]):
        w = Window.partitionBy(*groups).orderBy(*order) if groups else Window.orderBy(*order)
        want = sorted(tuple(r) for r in df.withColumn("p", F.row_number().over(w)).collect())
        got = sorted(tuple(r) for r in with_positions(df, order, groups, "p", partitions=3)
                     .select("g", "v", "id", "p").collect())
        assert got == want


def test_top_n_per_group_ties_and_limits(spark):
    df = spark.createDataFrame([("s", "b", 2), ("s", "a", 2), ("s", "c", 1), ("t", "x", 5)],
                               "subject string, teacher string, n bigint")
    order = [F.col("n").desc(), F.col("teacher").asc()]
    got = sorted(tuple(r) for r in top_n_per_group(df, ["subject"], order, 2)
                 .select("subject", "position", "teacher").collect())
    assert got == [("s", 1, "a"), ("s", 2, "b"), ("t", 1, "x")]
    assert top_n_per_group(df, ["subject"], order, 0).count() == 0
    assert top_n_per_group(df, ["subject"], order, 10).count() == 4
    assert [r["teacher"] for r in top_k(df, order, 3).orderBy("position").collect()] == ["x", "a", "b"]


def test_rank_desc_leaves_gaps(spark):
    df = spark.createDataFrame([(i, n) for i, n in enumerate([40, 7, 7, 7, 12, 0])], "id int, n bigint")
    got = {r["n"]: r["rk"] for r in rank_desc(df, "n", "rk").collect()}
    assert got == {40: 1, 12: 2, 7: 3, 0: 6}
