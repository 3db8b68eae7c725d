"""Influence of pages against a plain solution of its equations, partly on a graph made up for the tests."""

import numpy as np
import pytest

from logmetrics.operators.influence import influence
from logmetrics.plans import geo, geo_sql
from tests.compare import duck_for


def _solved(nodes, links, damping):
    """The fixed point of influence = (1 - d) / N + d * (what links bring + an equal part of what has no links)."""
    place = {node: i for i, node in enumerate(nodes)}
    flow = np.zeros((len(nodes), len(nodes)))
    for source, target, n in links:
        flow[place[target], place[source]] += n
    out = flow.sum(axis=0)
    flow[:, out > 0] /= out[out > 0]
    flow[:, out == 0] = 1 / len(nodes)
    solution = np.linalg.solve(np.eye(len(nodes)) - damping * flow, np.full(len(nodes), (1 - damping) / len(nodes)))
    return dict(zip(nodes, solution))


def test_influence_in_cycles_equals_solved_equations(spark):
    nodes = list("abcdefgh")  # a-b-c is a cycle, f and g only link to each other, h stands alone
    links = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("a", "d", 1), ("d", "e", 5), ("e", "b", 1), ("f", "g", 1), ("g", "f", 9)]
    got = dict(map(tuple, influence(spark.createDataFrame([(n,) for n in nodes], "node string"),
                                    spark.createDataFrame(links, "source string, target string, n bigint"), 0.4).collect()))
    assert got == pytest.approx(_solved(nodes, links, 0.4), rel=1e-6)


def test_page_influence_equals_solved_equations(spark, data_root):
    folder = f"{data_root}/odd"
    visits = duck_for(folder).sql("WITH" + geo_sql.ACCESS_LINES + "SELECT host || path, referrer FROM lines").fetchall()
    pages, links = set(), []
    for page, referrer in visits:
        page = page.split("?")[0]
        pages.add(page)
        for start in ("http://", "https://"):
            if referrer.startswith(start):
                source = referrer[len(start):].split("?")[0]
                pages.add(source)
                links += [(source, page, 1)] if source != page else []
    got = dict(map(tuple, geo.page_influence(spark, folder).collect()))
    assert sum(got.values()) == pytest.approx(1)
    assert got == pytest.approx(_solved(sorted(pages), links, 0.85), rel=1e-6)


def test_no_visits_have_no_pages(spark, scratch):
    spark.createDataFrame([], "file string, line string").write.parquet(f"{scratch}/access_log.parquet")
    assert geo.page_influence(spark, scratch).collect() == []
