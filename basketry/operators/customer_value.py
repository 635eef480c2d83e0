"""Scores of buyers by recency, frequency and spend.

A score says in which fifth of all buyers a customer lies, counting only buyers who
are strictly worse, so equal values get equal scores.  The number of worse buyers
is looked up per different value; no task sorts all buyers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators import ordering
from basketry.operators.ranking import bounded
from basketry.sources.files import checkpointed

LEVELS = 5
#: Prices are added up in any order, so sums are rounded before they are compared.
SPEND_DECIMALS = 6


def buyer_values(purchases: DataFrame) -> DataFrame:
    """``customer_id, recency_days, purchase_days, spend`` of every buyer; null prices add nothing."""
    spend = F.round(F.coalesce(F.sum("price"), F.lit(0.0)), SPEND_DECIMALS)
    buyers = purchases.groupBy("customer_id").agg(
        F.max("t_dat").alias("_latest"), F.countDistinct("t_dat").alias("purchase_days"), spend.alias("spend"))
    last = purchases.agg(F.max("t_dat").alias("_last"))
    return buyers.crossJoin(bounded(last)).select(
        "customer_id", F.datediff("_last", "_latest").alias("recency_days"), "purchase_days", "spend")


def value_scores(purchases: DataFrame, levels: int = LEVELS) -> DataFrame:
    """:func:`buyer_values` with ``recency_score, frequency_score, spend_score`` from 1 to ``levels``, the best."""
    scored = checkpointed(buyer_values(purchases).withColumn("_freshness", -F.col("recency_days")))
    scored = scored.crossJoin(bounded(scored.agg(F.count(F.lit(1)).alias("_buyers"))))
    for column, score in (("_freshness", "recency_score"), ("purchase_days", "frequency_score"), ("spend", "spend_score")):
        worse = ordering.rows_below(scored, column, "_worse")
        level = F.floor(F.lit(levels) * F.col("_worse") / F.col("_buyers")) + 1
        scored = scored.join(worse, column).withColumn(score, level.cast("int")).drop("_worse")
    return scored.select("customer_id", "recency_days", "purchase_days", "spend", "recency_score", "frequency_score", "spend_score")
