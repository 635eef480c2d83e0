"""Demographic segments and the segment × article rating table.

A segment is an (age bucket, FN, Active) triple.  There are at most
``n_buckets`` × |FN| × |Active| of them, so segment tables are tiny and are
joined by broadcast; purchase-sized frames are never collected per segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators import encoding
from basketry.operators.cleaning import first_price_per_article
from basketry.operators.ranking import bounded
from basketry.sources.files import checkpointed

SEGMENT_KEYS = ["bucket", "FN", "Active"]
N_AGE_BUCKETS = 4


def assign_segments(profiles: DataFrame, n_buckets: int = N_AGE_BUCKETS) -> DataFrame:
    """Profiles with ``bucket`` and ``segment`` (null unless age, FN and Active are all known).

    Segments are numbered from 0 in ascending (bucket, FN, Active) order over
    the triples that occur.
    """
    bucketed = encoding.quantile_buckets(profiles, "age", n_buckets)
    complete = bucketed.where(F.col("bucket").isNotNull() & F.col("FN").isNotNull() & F.col("Active").isNotNull())
    keys = complete.select(*SEGMENT_KEYS).distinct()
    numbered = keys.withColumn(
        "segment", (F.row_number().over(Window.orderBy(*SEGMENT_KEYS)) - 1).cast("int")
    )
    return bucketed.join(bounded(numbered), SEGMENT_KEYS, "left")


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Per segment: its keys, number of profiles and mean age (each customer once)."""
    return (
        segmented.where(F.col("segment").isNotNull())
        .groupBy("segment", *SEGMENT_KEYS)
        .agg(F.count(F.lit(1)).alias("n_customers"), F.avg("age").alias("mean_age"))
    )


def segment_customer_lists(segmented: DataFrame) -> DataFrame:
    """Per segment: profile count and the sorted list of its customer ids."""
    return (
        segmented.where(F.col("segment").isNotNull())
        .groupBy("segment")
        .agg(F.count(F.lit(1)).alias("n_customers"), F.sort_array(F.collect_list("customer_id")).alias("customers"))
    )


def segment_ratings(purchases: DataFrame, segmented: DataFrame) -> DataFrame:
    """Rating of every sold article for every segment that bought something.

    ``count`` is the segment's rows of the article (0 when it never bought it,
    which gives the model its negative examples), ``rating`` is count over the
    segment's largest count; ``mean_age`` and the article's first ``price``
    are attached.
    """
    members = segmented.where(F.col("segment").isNotNull()).select("customer_id", "segment")
    # used three times below: counted once and saved, one row per segment and article
    counts = checkpointed(
        purchases.select("customer_id", "article_id")
        .join(members, "customer_id")
        .groupBy("segment", "article_id")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    observed = counts.select("segment").distinct()
    sold = purchases.select("article_id").distinct()
    # Every observed segment (a bounded handful) against every sold article.
    grid = sold.crossJoin(bounded(observed))
    filled = grid.join(counts, ["segment", "article_id"], "left").fillna(0, subset=["count"])
    peaks = counts.groupBy("segment").agg(F.max("count").alias("_peak"))
    profiles = segment_profiles(segmented).select("segment", "mean_age")
    prices = first_price_per_article(purchases)
    return (
        filled.join(bounded(peaks), "segment")
        .join(bounded(profiles), "segment")
        .join(prices, "article_id", "left")
        .select(
            "segment", "article_id", "count",
            (F.col("count") / F.col("_peak")).alias("rating"),
            "mean_age", "price",
        )
    )


TRAITS = ("product_group_name", "colour_group_name")


def _trait_counts(purchases: DataFrame, segmented: DataFrame, catalogue: DataFrame,
                  traits: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """``segment, trait, label, rows`` and ``trait, label, overall_share`` from counted purchases."""
    members = segmented.where(F.col("segment").isNotNull()).select("customer_id", "segment")
    bought = purchases.select("customer_id", "article_id")
    per_segment = bought.join(members, "customer_id").groupBy("segment", "article_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_article = bought.groupBy("article_id").agg(F.count(F.lit(1)).alias("_n"))
    labels = catalogue.select(
        "article_id",
        F.explode(F.array(*[F.struct(F.lit(t).alias("trait"), F.col(t).cast("string").alias("label"))
                            for t in traits])).alias("_t"),
    ).select("article_id", "_t.trait", "_t.label")
    seg = per_segment.join(labels, "article_id").groupBy("segment", "trait", "label").agg(F.sum("_n").alias("rows"))
    overall = per_article.join(labels, "article_id").groupBy("trait", "label").agg(F.sum("_n").alias("_all"))
    overall = overall.select(
        "trait", "label", (F.col("_all") / F.sum("_all").over(Window.partitionBy("trait"))).alias("overall_share")
    )
    return seg, overall


def trait_affinity(purchases: DataFrame, segmented: DataFrame, catalogue: DataFrame,
                   traits: tuple[str, ...] = TRAITS) -> DataFrame:
    """Per segment and article trait label: purchase rows, shares and lift.

    ``segment_share`` is the label's share of the segment's purchase rows
    (of articles in the catalogue), ``overall_share`` the same share over
    all purchases and ``lift`` their ratio.  Purchase rows are first counted
    per (segment, article) and per article, so the catalogue labels are
    joined to counts, never to raw purchase rows; the label tables have one
    row per trait label and the share windows run over them.
    """
    seg, overall = _trait_counts(purchases, segmented, catalogue, traits)
    seg = seg.withColumn("segment_share", F.col("rows") / F.sum("rows").over(Window.partitionBy("segment", "trait")))
    return seg.join(overall, ["trait", "label"]).select(
        "segment", "trait", "label", "rows", "segment_share", "overall_share",
        (F.col("segment_share") / F.col("overall_share")).alias("lift"),
    )


def trait_mix_tests(purchases: DataFrame, segmented: DataFrame, catalogue: DataFrame,
                    traits: tuple[str, ...] = TRAITS, confidence: float = 0.95) -> DataFrame:
    """Chi-square goodness of fit of each segment's label mix against all purchases.

    Per (segment, trait): ``n`` purchase rows, ``labels`` (every label of
    the trait over all purchases, those the segment never bought counting
    as observed 0), ``chi2`` = Σ (observed − n·overall_share)² ÷
    (n·overall_share), ``df`` = labels − 1, ``p_value`` and ``differs``
    (p ≤ 1 − confidence).  The cell grid is segments × labels, bounded by
    the catalogue's label count, not by the purchases.
    """
    from basketry.functions import stats

    seg, overall = _trait_counts(purchases, segmented, catalogue, traits)
    totals = seg.groupBy("segment", "trait").agg(F.sum("rows").alias("n"))
    cells = (
        totals.join(overall, "trait")
        .join(seg, ["segment", "trait", "label"], "left")
        .fillna(0, subset=["rows"])
        .withColumn("_exp", F.col("n") * F.col("overall_share"))
    )
    tests = cells.groupBy("segment", "trait", "n").agg(
        F.count(F.lit(1)).alias("labels"),
        F.sum(F.pow(F.col("rows") - F.col("_exp"), 2) / F.col("_exp")).alias("chi2"),
    ).withColumn("df", (F.col("labels") - 1).cast("int"))
    return tests.withColumn("p_value", F.when(F.col("df") > 0, stats.p_chi2_upper(F.col("chi2"), F.col("df")))).withColumn(
        "differs", F.col("p_value") <= F.lit(1.0 - confidence)
    ).select("segment", "trait", "n", "labels", "chi2", "df", "p_value", "differs")
