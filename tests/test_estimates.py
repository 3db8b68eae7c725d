"""Estimates stay within their stated error of the exact answers."""

import os

from logmetrics.plans import geo, words


def test_distinct_ips_estimate_within_ten_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = {r["province"]: r["n_ips"] for r in geo.province_distinct_ips(spark, folder).collect()}
    est = {r["province"]: r["n_ips_est"] for r in geo.province_distinct_ips_approx(spark, folder).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[p] - n) <= 0.1 * n for p, n in exact.items())


def test_distinct_word_estimate_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = words.word_count(spark, folder).count()
    est = words.distinct_word_estimate(spark, folder).first()["distinct_words"]
    assert abs(est - exact) <= 0.05 * exact


def test_sql_function_plan_uses_hash_join(spark, data_root):
    df = geo.province_visits_sql_function(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan and "HashJoin" in plan
