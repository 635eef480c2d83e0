"""Top-k lists, ranked collections and the best-seller fallback.

Per-group top-k is a ``row_number`` filter, which Spark plans with a partial
``WindowGroupLimit`` before the shuffle: each map task forwards at most ``k``
rows per group, so a hot group never ships all of its rows.  Lists are
collected only after that limit, so every collected array has at most ``k``
entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.format import format_prediction

TOP_K = 12


def bounded(df: DataFrame) -> DataFrame:
    """Broadcast hint for a frame whose row count is bounded by construction.

    Used only for outputs of a global ``limit`` (a top-k list) or of a
    grouping over a handful of fixed keys, never for frames that grow with
    the data; those are left to adaptive execution, which measures them.
    """
    return F.broadcast(df)


def item_counts(purchases: DataFrame, item: str = "article_id", count_col: str = "count") -> DataFrame:
    """Purchase rows per item, repeats counted."""
    return purchases.groupBy(item).agg(F.count(F.lit(1)).alias(count_col))


def top_items(purchases: DataFrame, k: int = TOP_K, item: str = "article_id") -> DataFrame:
    """The ``k`` items with the most rows, ties by ascending id: ``rank, item, count``."""
    return rank_counts(item_counts(purchases, item), k, item)


def rank_counts(counts: DataFrame, k: int = TOP_K, item: str = "article_id") -> DataFrame:
    """The ``k`` largest ``count`` rows of per-item counts, ties by ascending id, numbered from 1.

    The global limit runs as a distributed top-k (each task keeps ``k``
    rows), so only ``k`` rows per task reach the final ordering.
    """
    top = counts.orderBy(F.desc("count"), F.asc(item)).limit(k)
    w = Window.orderBy(F.desc("count"), F.asc(item))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), item, "count")


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, numbered from 1."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def collect_ranked(ranked: DataFrame, group: list[str], item: str, rank_col: str = "rank",
                   out_col: str = "items") -> DataFrame:
    """Collect each group's items into an array ordered by rank.

    The order is fixed inside the aggregate (sorting before ``collect_list``
    does not survive the shuffle).
    """
    pairs = F.sort_array(F.collect_list(F.struct(F.col(rank_col).alias("r"), F.col(item).alias("i"))))
    return ranked.groupBy(*group).agg(F.transform(pairs, lambda s: s["i"]).alias(out_col))


def best_seller_list(purchases: DataFrame, k: int = TOP_K, item: str = "article_id",
                     out_col: str = "fallback") -> DataFrame:
    """One-row frame holding the best-seller list as an array."""
    top = top_items(purchases, k, item)
    pairs = F.sort_array(F.collect_list(F.struct("rank", item)))
    return top.agg(F.transform(pairs, lambda s: s[item]).alias(out_col))


def fill_with_fallback(customers: DataFrame, recs: DataFrame, fallback: DataFrame,
                       user: str = "customer_id", items: str = "items") -> DataFrame:
    """Give every customer their list, or the one-row ``fallback`` list when they have none.

    Returns ``customer_id, prediction``; customers must be distinct.
    """
    out = (
        customers.join(recs, user, "left")
        .crossJoin(bounded(fallback))
        .select(user, format_prediction(F.coalesce(F.col(items), F.col("fallback"))).alias("prediction"))
    )
    return out


def fill_up(customers: DataFrame, recs: DataFrame, popular: DataFrame, k: int = TOP_K,
            user: str = "customer_id", items: str = "items") -> DataFrame:
    """Give every customer ``k`` items: their own list first, then the most popular ones it lacks.

    ``popular`` is a one-row ``fallback`` list as :func:`best_seller_list`
    makes it; with ``2 * k`` entries it fills any list.  Returns
    ``customer_id, prediction``; customers must be distinct.
    """
    own = F.coalesce(F.col(items), F.array().cast("array<string>"))
    filled = F.slice(F.array_distinct(F.concat(own, F.coalesce("fallback", F.array().cast("array<string>")))), 1, k)
    return (
        customers.join(recs, user, "left")
        .crossJoin(bounded(popular))
        .select(user, format_prediction(filled).alias("prediction"))
    )


def all_customers(*id_frames: DataFrame, user: str = "customer_id") -> DataFrame:
    """Distinct union of the customer ids of several frames."""
    frames = [f.select(user) for f in id_frames]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def average_precision(lists: DataFrame, actual: DataFrame, k: int = TOP_K, user: str = "customer_id",
                      item: str = "article_id") -> DataFrame:
    """Average precision at ``k`` of each customer's ranked list against their purchases.

    ``lists``: ``user, rank, item`` (or ``rank, item`` for one list shared by
    everyone; it must then be small, such as a best-seller list).
    ``actual``: distinct ``user, item`` pairs.  Returns ``user, ap`` for every
    customer of ``actual``: the sum over hits of (hits so far ÷ rank), divided
    by ``min(k, purchases)``; customers without a hit get 0.
    """
    sizes = actual.groupBy(user).agg(F.count(F.lit(1)).alias("_na"))
    top = lists.where(F.col("rank") <= k)
    if user in lists.columns:
        hits = actual.join(top, [user, item])
    else:
        hits = actual.join(bounded(top.select("rank", item)), item)
    precision = F.row_number().over(Window.partitionBy(user).orderBy("rank")) / F.col("rank")
    summed = hits.select(user, precision.alias("_p")).groupBy(user).agg(F.sum("_p").alias("_s"))
    return sizes.join(summed, user, "left").select(
        user, (F.coalesce(F.col("_s"), F.lit(0.0)) / F.least(F.lit(k), F.col("_na"))).alias("ap")
    )


def list_items(recs: DataFrame, user: str = "customer_id", prediction: str = "prediction") -> DataFrame:
    """``user, rank, article_id`` rows of space-separated submission lists (rank from 1)."""
    return recs.select(user, F.posexplode(F.split(F.col(prediction), " ")).alias("_pos", "article_id")).where(
        F.col("article_id") != ""
    ).select(user, (F.col("_pos") + 1).cast("int").alias("rank"), "article_id")


def list_overlap(left: DataFrame, right: DataFrame, user: str = "customer_id",
                 prediction: str = "prediction") -> DataFrame:
    """Per customer of both submissions: list sizes, articles in common and their share.

    Both inputs are ``user, prediction`` submissions.  Lists are exploded to
    one row per (customer, article) and matched with a key join, so the
    work is proportional to the list rows.  ``overlap`` is the common count
    over the longer of the two lists (1 when the lists hold the same
    articles, in any order).
    """
    a = list_items(left, user, prediction).select(user, "article_id").distinct()
    b = list_items(right, user, prediction).select(user, "article_id").distinct()
    sizes_a = a.groupBy(user).agg(F.count(F.lit(1)).alias("n_left"))
    sizes_b = b.groupBy(user).agg(F.count(F.lit(1)).alias("n_right"))
    common = a.join(b, [user, "article_id"]).groupBy(user).agg(F.count(F.lit(1)).alias("common"))
    return (
        sizes_a.join(sizes_b, user)
        .join(common, user, "left")
        .select(
            user, "n_left", "n_right",
            F.coalesce(F.col("common"), F.lit(0)).alias("common"),
            (F.coalesce(F.col("common"), F.lit(0)) / F.greatest(F.col("n_left"), F.col("n_right"))).alias("overlap"),
        )
    )
