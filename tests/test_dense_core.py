"""The dense core against a plain Python version."""

import random
from collections import Counter

from basketry.operators import dense_core as dense_core_module
from basketry.operators.dense_core import dense_core
from basketry.plans import preparation
from basketry.sources.files import checkpointed


def plain_core(pairs, partners):
    while True:
        users, items = Counter(u for u, _ in pairs), Counter(i for _, i in pairs)
        left = {(u, i) for u, i in pairs if users[u] >= partners and items[i] >= partners}
        if left == pairs:
            return left
        pairs = left


def test_matches_plain_version(spark):
    rng = random.Random(6)
    pairs = {(f"c{int(40 * rng.random() ** 2)}", f"a{int(40 * rng.random() ** 2)}") for _ in range(600)}
    counts = spark.createDataFrame([(u, i, 2) for u, i in sorted(pairs)], "customer_id string, article_id string, count long")
    for partners in (5, 30):
        got = {(r["customer_id"], r["article_id"]) for r in dense_core(counts, partners).collect()}
        assert got == plain_core(pairs, partners)
    assert 0 < len(plain_core(pairs, 5)) < len(pairs)


def test_whole_table(spark, sf01):
    got = preparation.dense_core_purchases(spark, sf01).collect()
    rows = Counter((r["customer_id"], r["article_id"]) for r in spark.read.parquet(f"{sf01}/purchases.parquet").select("customer_id", "article_id").collect())
    core = plain_core(set(rows), 5)
    assert {(r["customer_id"], r["article_id"]): r["count"] for r in got} == {p: rows[p] for p in core}


def test_passes_move_codes_instead_of_ids(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(dense_core_module, "checkpointed", lambda df: kept.append(df.schema) or checkpointed(df))
    counts = spark.createDataFrame([(f"c{u}", f"a{i}", 1) for u in range(6) for i in range(6)] + [("c9", "a9", 1)], "customer_id string, article_id string, count long")
    assert dense_core(counts).count() == 36
    assert len(kept) > 2 and all("string" not in schema.simpleString() for schema in kept[1:])
