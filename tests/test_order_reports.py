"""Reports that follow one order after another, on rows made up for the tests."""

import ipaddress
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logmetrics.operators import ranges
from logmetrics.operators.ranking import running_total, with_previous
from logmetrics.plans import geo, geo_sql
from tests.compare import duck_for


@pytest.mark.parametrize("groups", [[], ["g"]])
def test_carried_values_equal_plain_windows(spark, groups):
    # One group holds most rows, one is null, and values are partly null.
    df = spark.range(9000).select(
        "id", F.when(F.col("id") % 50 == 0, F.lit(None)).when(F.col("id") % 9 == 0, F.col("id") % 4).otherwise(7).alias("g"),
        (F.col("id") * 7919 % 9001).alias("at"), F.when(F.col("id") % 5 > 0, F.col("id") % 100).alias("v"))
    w = Window.partitionBy(*groups).orderBy("at")
    plain = df.select("*", F.lag("v").over(w).alias("previous"), F.sum("id").over(w).alias("total"))
    previous = with_previous(df, F.col("v"), ["at"], groups, partitions=6)
    assert previous.count() == 9000 and previous.exceptAll(plain.drop("total")).count() == 0
    total = running_total(df, "id", ["at"], groups, partitions=6)
    assert total.count() == 9000 and total.exceptAll(plain.drop("previous")).count() == 0


def test_prefixes_are_the_fewest_networks(spark):
    r = random.Random(5)
    pairs = [sorted(r.randrange(1 << bits) for _ in range(2)) for bits in (4, 8, 17, 32) for _ in range(60)]
    pairs += [[0, 2**32 - 1], [0, 0], [2**32 - 1] * 2, [1, 2**32 - 2], [2**31 - 1, 2**31]]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, lo bigint, hi bigint")
    got = {x["i"]: sorted(map(tuple, x["p"]))
           for x in rows.select("i", ranges.prefixes(F.col("lo"), F.col("hi")).alias("p")).collect()}
    for i, (lo, hi) in enumerate(pairs):
        networks = ipaddress.summarize_address_range(ipaddress.IPv4Address(lo), ipaddress.IPv4Address(hi))
        assert got[i] == [(int(n.network_address), n.prefixlen) for n in networks]


def test_prefixes_say_what_the_rules_say(spark, data_root):
    rows = geo.address_prefixes(spark, f"{data_root}/odd").collect()
    networks = sorted((ipaddress.ip_network(r["prefix"]), r["province"], r["city"]) for r in rows)
    assert all(a[0].broadcast_address < b[0].network_address for a, b in zip(networks, networks[1:]))
    ends = [(int(n.network_address), int(n.broadcast_address), p, c) for n, p, c in networks]
    joined = []
    for lo, hi, province, city in ends:
        if joined and joined[-1][1] + 1 == lo and joined[-1][2:] == (province, city):
            lo = joined.pop()[0]
        joined.append((lo, hi, province, city))
    assert joined == sorted(duck_for(f"{data_root}/odd").sql(geo_sql.IP_RULES_DISJOINT_SQL).fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_period_visitors_are_close_to_the_exact_number(spark, data_root, scale):
    exact = dict(duck_for(f"{data_root}/{scale}").sql(geo_sql.VISITORS_IN_PERIOD_SQL).fetchall())
    got = {r["province"]: r["n_visitors_est"] for r in geo.visitors_any_period(spark, f"{data_root}/{scale}").collect()}
    assert got.keys() == exact.keys() and len(got) > 1
    assert all(abs(got[p] - n) <= 0.05 * n for p, n in exact.items())


def test_address_function_needs_no_broadcast(spark, data_root):
    rules = spark.createDataFrame(
        [(0, 9, "a'b\\", None), (5, 5, "inner", None), (70000, 70000 + 2**17, "wide", None)]
        + [(2**20 + 2 * i, 2**20 + 2 * i, f"p{i % 7}", None) for i in range(2000)],
        "lo bigint, hi bigint, province string, city string")
    index = ranges.RangeIndex.build(rules, broadcast_bytes=0)
    points = spark.createDataFrame([(x,) for x in (-1, 0, 4, 5, 6, 9, 10, 69999, 70000, 131072, 201072, 201073, 2**32, None)]
                                   + [(2**20 + i,) for i in range(4001)], "ip_num bigint")
    want = ranges.lookup(points, index, with_city=False).select(
        "ip_num", F.when(F.col("ip_num").isNotNull(), F.col("province")))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for threshold in ("-1", limit):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
            geo.register_province_function(spark, index, "province_trial")
            points.createOrReplaceTempView("trial_points")
            got = spark.sql("SELECT ip_num, province_trial(ip_num) FROM trial_points")
            assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, map(tuple, want.collect())))
            plan = got._jdf.queryExecution().executedPlan().toString()
            assert "Cartesian" not in plan and "NestedLoop" not in plan
            assert [r[1] for r in spark.sql("SELECT province_trial(ip_num) p, count(*) n FROM trial_points "
                                            "WHERE ip_num < 10 GROUP BY province_trial(ip_num) ORDER BY p").collect()] == [4, 1, 1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
