"""Joins and set operations between purchases and the two dimension tables.

Fact-to-dimension joins are written as plain equi-joins: adaptive execution
turns them into broadcast joins when the dimension side measures small, and
splits a hot key (a best-selling article, a heavy buyer) into several tasks
when it stays a sort-merge join.  Dimension sides are projected to the join
key and the attributes needed before the join, so only those bytes move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich(facts: DataFrame, dims: Sequence[tuple[DataFrame, str, Sequence[str]]]) -> DataFrame:
    """Left-join each ``(dimension, key, attributes)`` to the facts; unmatched facts stay."""
    out = facts
    for dim, key, attrs in dims:
        out = out.join(dim.select(key, *attrs), key, "left")
    return out


def keys_only_in_one(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Distinct keys present in exactly one of ``a`` and ``b`` (symmetric difference)."""
    left = a.select(key).distinct().withColumn("_a", F.lit(True))
    right = b.select(key).distinct().withColumn("_b", F.lit(True))
    return left.join(right, key, "full").where(F.col("_a").isNull() | F.col("_b").isNull()).select(key)


def without_match(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Rows of ``a`` whose key has no row in ``b``."""
    return a.join(b.select(key), key, "left_anti")


def with_match(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Rows of ``a`` whose key has a row in ``b``."""
    return a.join(b.select(key), key, "left_semi")


def coverage_audit(window: DataFrame, profiles: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row of coverage counts between purchases and the two dimensions.

    ``customers_without_purchase``: profiles with no purchase row;
    ``ids_one_side``: customer ids in exactly one of profiles and buyers;
    ``unsold_articles``: catalogue ids with no purchase row;
    ``unknown_articles_sold``: purchased article ids absent from the catalogue.
    """
    buyers = window.select("customer_id").distinct().withColumn("_buyer", F.lit(1))
    members = profiles.select("customer_id").distinct().withColumn("_member", F.lit(1))
    people = buyers.join(members, "customer_id", "full").agg(
        F.count(F.when(F.col("_buyer").isNull(), True)).alias("customers_without_purchase"),
        F.count(F.when(F.col("_buyer").isNull() | F.col("_member").isNull(), True)).alias("ids_one_side"),
    )
    sold = window.select("article_id").distinct().withColumn("_sold", F.lit(1))
    listed = catalogue.select("article_id").distinct().withColumn("_listed", F.lit(1))
    items = sold.join(listed, "article_id", "full").agg(
        F.count(F.when(F.col("_sold").isNull(), True)).alias("unsold_articles"),
        F.count(F.when(F.col("_listed").isNull(), True)).alias("unknown_articles_sold"),
    )
    return people.crossJoin(items)
