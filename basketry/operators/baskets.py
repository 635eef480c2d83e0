"""Rules about articles that go into the same basket.

A basket is what one customer takes on one day.  Pairs are formed within baskets
only; a basket with very many articles is cut into chunks that meet pairwise, so no
task holds the pairs of a whole basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators import neighbours
from basketry.operators.ranking import bounded
from basketry.sources.files import checkpointed


def basket_articles(purchases: DataFrame) -> DataFrame:
    """Distinct ``basket, article_id``; several pieces of an article count once."""
    basket = F.struct("customer_id", "t_dat").alias("basket")
    return purchases.select(basket, "article_id").distinct()


def association_rules(purchases: DataFrame, chunk: int = neighbours.CHUNK) -> DataFrame:
    """How often an article comes with another, for every ordered pair that shares a basket.

    Returns ``article_id, other_article_id, n_baskets`` (those with both),
    ``support`` (their share of all baskets), ``confidence`` (their share of the
    first article's baskets) and ``lift`` (confidence over the other article's
    share of all baskets).
    """
    held = checkpointed(basket_articles(purchases))
    total = held.agg(F.countDistinct("basket").alias("_total"))
    sizes = held.groupBy("article_id").agg(F.count(F.lit(1)).alias("_own"))
    pairs = neighbours.co_rating_sums(held, "basket", "article_id", {"n_baskets": F.lit(1)}, chunk)
    others = sizes.select(F.col("article_id").alias("other_article_id"), F.col("_own").alias("_other"))
    counted = pairs.withColumnsRenamed({"i": "article_id", "j": "other_article_id"}).join(sizes, "article_id").join(
        others, "other_article_id").crossJoin(bounded(total))
    return counted.select(
        "article_id", "other_article_id", "n_baskets",
        (F.col("n_baskets") / F.col("_total")).alias("support"),
        (F.col("n_baskets") / F.col("_own")).alias("confidence"),
        (F.col("n_baskets") / F.col("_own") / (F.col("_other") / F.col("_total"))).alias("lift"),
    )
