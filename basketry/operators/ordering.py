"""Exact ranks and quantiles without putting all values into one task.

Values are counted first, so a value that many rows share is a single row.  The
counts are sorted over range partitions; each partition sums up its own rows, and
one offset per partition is added.  The sorted table is checkpointed, so that the
sampled range bounds cannot change between the two steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.ranking import bounded
from basketry.sources.files import checkpointed


def running_total(df: DataFrame, order: Sequence[Column | str], amount: Column | int = 1, out: str = "before") -> DataFrame:
    """Add ``out``, the sum of ``amount`` over all rows that come earlier in ``order``.

    With the default amount this is the row's position from 0.  ``order``
    should tell all rows apart, else equal ones follow each other in any order.
    """
    value = F.lit(amount) if isinstance(amount, int) else amount
    placed = df.withColumn("_amount", value.cast("bigint")).orderBy(*order)
    placed = checkpointed(placed.withColumn("_part", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()))
    sums = placed.groupBy("_part").agg(F.sum("_amount").alias("_sum"))
    earlier_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = sums.select("_part", F.coalesce(F.sum("_sum").over(earlier_parts), F.lit(0)).alias("_offset"))
    earlier_rows = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum("_amount").over(earlier_rows), F.lit(0))
    return placed.join(bounded(offsets), "_part").withColumn(out, F.col("_offset") + within).drop(
        "_part", "_at", "_amount", "_offset")


def rows_below(df: DataFrame, column: str, out: str = "below") -> DataFrame:
    """``column`` and ``out`` for each different non-null value: how many rows hold a smaller one."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return running_total(counts, [column], F.col("_n"), out).drop("_n")


def count_quantiles(counts: DataFrame, value: str, count: str, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles of counted values: ``*by, n, min, max, quantiles``.

    ``counts`` has one row per group and value with the number of rows that
    hold it; null values don't count, and a group without any is left out.  The
    quantile for ``p`` lies at position ``p * (n - 1)`` of the sorted rows, linearly
    interpolated between the two beside it.
    """
    known = counts.where(F.col(value).isNotNull()).withColumn("_group", F.struct(*by) if by else F.lit(0))
    placed = running_total(known, ["_group", value], F.col(count))
    # groups are the labels of categories, so there are few of them
    groups = placed.groupBy("_group").agg(F.sum(count).alias("n"), F.min("before").alias("_first"))
    placed = placed.select("_group", value, count, "before").join(bounded(groups), "_group")
    start = F.col("before") - F.col("_first")

    def value_at(position: Column) -> Column:
        return F.max(F.when((start <= position) & (position < start + F.col(count)), F.col(value).cast("double")))

    places = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    ends = [(value_at(F.floor(place)), value_at(F.ceil(place))) for place in places]
    found = placed.groupBy("_group", "n").agg(
        F.min(value).alias("min"), F.max(value).alias("max"),
        *[low.alias(f"_low{i}") for i, (low, _) in enumerate(ends)],
        *[high.alias(f"_high{i}") for i, (_, high) in enumerate(ends)],
    )
    between = [
        F.when(F.col(f"_low{i}") == F.col(f"_high{i}"), F.col(f"_low{i}")).otherwise(
            (F.ceil(place) - place) * F.col(f"_low{i}") + (place - F.floor(place)) * F.col(f"_high{i}"))
        for i, place in enumerate(places)
    ]
    return found.select(*[F.col(f"_group.{c}") for c in by], "n", "min", "max", F.array(*between).alias("quantiles"))


def quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """:func:`count_quantiles` of the rows of ``df``."""
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    return count_quantiles(counts, value, "_n", probs, by)
