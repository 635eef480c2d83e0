"""Purchase rows to customer–article ratings.

Repeated purchase rows are the rating signal, so nothing here deduplicates.
Counting is a partial (map-side) aggregation, so a hot article or buyer never
ships its raw rows to a single task.

Per-customer normalisations use a window over the *pair* table: a customer's
pairs are bounded by the catalogue size, whatever their row count.  Per-article
statistics, whose groups grow with the number of buyers, are computed with a
grouped aggregate and joined back (adaptive execution broadcasts the small
side or splits a skewed key at run time).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Purchase window the recommendation jobs train on (both ends included).
WINDOW_START = "2020-01-01"
WINDOW_END = "2020-10-01"


def purchase_window(purchases: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END,
                    date_col: str = "t_dat") -> DataFrame:
    """Rows whose date lies from ``start`` to ``end``, both ends included.

    The filter is pushed down to the Parquet scan; row order plays no part,
    so late-arriving rows count by their date.
    """
    return purchases.where(F.col(date_col).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def purchase_counts(purchases: DataFrame, user: str = "customer_id", item: str = "article_id",
                    count_col: str = "count") -> DataFrame:
    """Rows per (user, item); identical rows each count."""
    return purchases.groupBy(user, item).agg(F.count(F.lit(1)).alias(count_col))


def rating_by_mean(counts: DataFrame, user: str = "customer_id", count_col: str = "count",
                   rating_col: str = "rating") -> DataFrame:
    """Pair count divided by the mean pair count of the same customer."""
    w = Window.partitionBy(user)
    return counts.withColumn(rating_col, F.col(count_col) / F.avg(count_col).over(w))


def rating_by_max(counts: DataFrame, user: str = "customer_id", count_col: str = "count",
                  rating_col: str = "rating") -> DataFrame:
    """Pair count divided by the largest pair count of the same customer."""
    w = Window.partitionBy(user)
    return counts.withColumn(rating_col, F.col(count_col) / F.max(count_col).over(w))


def rating_min_max(counts: DataFrame, item: str = "article_id", count_col: str = "count",
                   rating_col: str = "rating") -> DataFrame:
    """Min-max scale each article's pair counts over its buyers.

    Articles whose buyers all share one count (including single-buyer
    articles) have no defined scale and are dropped.
    """
    bounds = counts.groupBy(item).agg(F.min(count_col).alias("_lo"), F.max(count_col).alias("_hi"))
    return (
        counts.join(bounds.where(F.col("_hi") > F.col("_lo")), item)
        .withColumn(rating_col, (F.col(count_col) - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
        .drop("_lo", "_hi")
    )


def uniform_hash(*cols: Column | str, seed: int = 0) -> Column:
    """Deterministic uniform number in [0, 1) from the given key columns.

    Unlike ``rand`` it does not depend on partitioning, so a split or sample
    drawn with it is the same on every run and every cluster layout.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52)


#: Added to a seed where folds are dealt, so that folds and splits are independent.
FOLD_SEED = 1_000_003


def split_by_hash(df: DataFrame, keys: list[str], train_fraction: float, seed: int,
                  part_col: str = "part") -> DataFrame:
    """Label each row ``train`` with probability ``train_fraction``, else ``test``.

    Rows must be unique on ``keys``; the label is a pure function of the keys
    and the seed.
    """
    u = uniform_hash(*keys, seed=seed)
    return df.withColumn(part_col, F.when(u < train_fraction, F.lit("train")).otherwise(F.lit("test")))


def fold_by_hash(df: DataFrame, keys: list[str], folds: int, seed: int, fold_col: str = "fold") -> DataFrame:
    """Assign each row (unique on ``keys``) to one of ``folds`` folds.

    The hash differs from that of :func:`split_by_hash`, so the folds of one
    part of a split with the same seed are all filled.
    """
    return df.withColumn(fold_col, F.floor(uniform_hash(*keys, seed=seed + FOLD_SEED) * folds).cast("int"))
