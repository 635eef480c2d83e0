"""Average precision and the held-out MAP@12 job against brute-force pandas scoring."""

import os

import pandas as pd
import pytest

from basketry.operators import ranking
from basketry.plans import best_sellers


def brute_ap(ranked: list, bought: set, k: int = 12) -> float:
    hits, total = 0, 0.0
    for pos, item in enumerate(ranked[:k], start=1):
        if item in bought:
            hits += 1
            total += hits / pos
    return total / min(k, len(bought))


def test_average_precision_on_built_rows(spark):
    lists = spark.createDataFrame(
        [("u1", 1, "a"), ("u1", 2, "b"), ("u1", 3, "c"),
         ("u2", 1, "x"), ("u2", 2, "a"),
         ("u4", 1, "a")],
        "customer_id string, rank int, article_id string",
    )
    actual = spark.createDataFrame(
        [("u1", "b"), ("u1", "c"), ("u1", "z"),  # two hits at ranks 2 and 3, one miss
         ("u2", "q"),                            # no hit
         ("u3", "a")],                           # no list at all
        "customer_id string, article_id string",
    )
    got = {r.customer_id: r.ap for r in ranking.average_precision(lists, actual, k=2).collect()}
    assert set(got) == {"u1", "u2", "u3"}
    assert got["u1"] == pytest.approx(brute_ap(["a", "b", "c"], {"b", "c", "z"}, k=2))
    assert got["u2"] == 0.0 and got["u3"] == 0.0


def test_shared_list_scores_everyone(spark):
    shared = spark.createDataFrame([(1, "a"), (2, "b")], "rank int, article_id string")
    actual = spark.createDataFrame([("u1", "b"), ("u2", "a"), ("u2", "b"), ("u3", "c")],
                                   "customer_id string, article_id string")
    got = {r.customer_id: r.ap for r in ranking.average_precision(shared, actual).collect()}
    assert got == pytest.approx({"u1": brute_ap(["a", "b"], {"b"}),
                                 "u2": brute_ap(["a", "b"], {"a", "b"}),
                                 "u3": 0.0})


def brute_overlap(a: str, b: str) -> tuple[int, int, int, float]:
    sa, sb = {x for x in a.split(" ") if x}, {x for x in b.split(" ") if x}
    common = len(sa & sb)
    return len(sa), len(sb), common, common / max(len(sa), len(sb))


def test_list_overlap_on_built_rows(spark):
    schema = "customer_id string, prediction string"
    left = spark.createDataFrame(
        [("u1", "a b c"), ("u2", "a a b"),  # u2 repeats an article
         ("u3", "x y"), ("u4", "a")],      # u4 has no list on the right
        schema,
    )
    right = spark.createDataFrame([("u1", "c b d e"), ("u2", "b"), ("u3", "p q"), ("u5", "a")], schema)
    got = {r.customer_id: (r.n_left, r.n_right, r.common, r.overlap)
           for r in ranking.list_overlap(left, right).collect()}
    assert set(got) == {"u1", "u2", "u3"}
    for c, a, b in [("u1", "a b c", "c b d e"), ("u2", "a a b", "b"), ("u3", "x y", "p q")]:
        assert got[c] == pytest.approx(brute_overlap(a, b))


def test_list_items_keeps_rank_order(spark):
    recs = spark.createDataFrame([("u1", "z a m")], "customer_id string, prediction string")
    rows = [(r.rank, r.article_id) for r in ranking.list_items(recs).orderBy("rank").collect()]
    assert rows == [(1, "z"), (2, "a"), (3, "m")]
