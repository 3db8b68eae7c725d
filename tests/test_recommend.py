"""Recommendations on purchases made up for the tests, against a plain version."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from logmetrics.operators import recommend


def _plain(purchases, k):
    bought = defaultdict(set)
    for user, item in purchases:
        if user is not None and item is not None:
            bought[user].add(item)
    buyers = Counter(i for items in bought.values() for i in items)
    both = Counter(pair for items in bought.values() for pair in combinations(sorted(items), 2))
    likeness = defaultdict(dict)
    for (p, q), n in both.items():
        likeness[p][q] = likeness[q][p] = n / (buyers[p] * buyers[q]) ** 0.5
    rows = []
    for user, items in bought.items():
        scores = Counter()
        for p in items:
            scores.update({q: s for q, s in likeness[p].items() if q not in items})
        best = sorted((-round(s, 6), q) for q, s in scores.items())[:k]
        rows += [(user, i + 1, q, -s) for i, (s, q) in enumerate(best)]
    return sorted(rows)


def _purchases(users, items, seed):
    r = random.Random(seed)
    rows = [(f"u{u}", f"p{int(r.random() ** 2 * items)}") for u in range(users) for _ in range(r.randrange(1, 7))]
    return rows + [("hot", f"p{i}") for i in range(items - 3)] + [(None, "p1"), ("u1", None), ("alone", "rare")] + rows[:9]


def test_recommendations_equal_plain_version(spark, monkeypatch):
    monkeypatch.setattr(recommend, "USERS", 16)
    monkeypatch.setattr(recommend, "ITEMS", 8)
    rows = _purchases(50, 40, 1)
    got = recommend.recommend(spark.createDataFrame(rows, "user string, product string"), k=3)
    assert sorted(map(tuple, got.collect())) == _plain(rows, 3)
    assert recommend.recommend(got.select("user", "product").limit(0)).collect() == []


def test_pairs_of_a_large_basket_are_made_in_many_pieces(spark):
    bought = spark.createDataFrame([(0, p) for p in range(300)] + [(1, 5), (1, 9)], "u bigint, p int")
    common = recommend.common_buyers(bought, piece=20)
    assert common.count() == 300 * 299 // 2
    assert [r.n for r in common.where("p = 5 and q = 9").collect()] == [2]
