"""Column profiles: frequencies, cardinalities, crosstabs and numeric summaries.

Several columns are profiled in one scan by turning each row into one
``(column_name, value)`` row per profiled column and grouping on both; the
grouping aggregates partially before the shuffle, so the fan-out costs scan
work, not network.

Exact quantiles are picked from value counts sorted over many tasks, so no task
holds all values; ``approx_quantiles`` is cheaper where an estimate will do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators import ordering
from basketry.operators.ranking import bounded
from basketry.sources.files import checkpointed


def long_values(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per input row and listed column: ``*keep, column_name, value`` (value as text)."""
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    )
    return df.select(*keep, F.inline(cells))


def frequency_table(df: DataFrame, column: str, count_col: str = "count") -> DataFrame:
    """Count and percentage (0–100) of rows per non-null value of ``column``.

    The total comes from a one-row aggregate joined by broadcast, not from an
    unpartitioned window, so the table of values stays distributed.
    """
    base = df.where(F.col(column).isNotNull())
    counts = base.groupBy(column).agg(F.count(F.lit(1)).alias(count_col))
    total = base.agg(F.count(F.lit(1)).alias("_total"))
    return (
        counts.crossJoin(bounded(total))
        .withColumn("percent", 100.0 * F.col(count_col) / F.col("_total"))
        .drop("_total")
    )


def frequency_extremes(counts: DataFrame, key: str, count_col: str = "count") -> DataFrame:
    """Rows holding the largest count ('most') and the smallest ('least'), all ties kept."""
    bounds = counts.agg(F.max(count_col).alias("_max"), F.min(count_col).alias("_min"))
    joined = counts.crossJoin(bounded(bounds))
    most = joined.where(F.col(count_col) == F.col("_max")).select(F.lit("most").alias("extreme"), key, count_col)
    least = joined.where(F.col(count_col) == F.col("_min")).select(F.lit("least").alias("extreme"), key, count_col)
    return most.unionByName(least)


def frequency_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: distinct non-null values and the mean, min and max rows per value."""
    per_value = (
        long_values(df, columns)
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_value.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_keys"),
        (F.sum("_n") / F.count(F.lit(1))).alias("mean_count"),
        F.min("_n").alias("min_count"),
        F.max("_n").alias("max_count"),
    )


def count_and_distinct(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: rows, non-null rows and distinct values with null counted as one value."""
    columns = list(columns or df.columns)
    per_value = (
        long_values(df, columns)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_value.groupBy("column_name").agg(
        F.sum("_n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("_n"))), F.lit(0)).cast("long").alias("n_non_null"),
        F.count(F.lit(1)).alias("n_distinct"),
    )


def column_cardinality(df: DataFrame) -> DataFrame:
    """Distinct values of every column (null counted once), with the lowest marked.

    ``is_lowest`` goes to the smallest count, ties to the earliest column.
    """
    positions = df.sparkSession.createDataFrame(
        [(c, i + 1) for i, c in enumerate(df.columns)], "column_name string, position int"
    )
    counts = count_and_distinct(df).select("column_name", "n_distinct")
    ranked = counts.join(bounded(positions), "column_name")
    w = Window.orderBy("n_distinct", "position")
    return ranked.select(
        "column_name", "position", "n_distinct", (F.row_number().over(w) == 1).alias("is_lowest")
    )


def observed_levels_grid(df: DataFrame, a: str, b: str) -> DataFrame:
    """Every combination of an observed value of ``a`` with one of ``b`` (rows with both non-null).

    The result is the crosstab's cell set, so its size is the product of the
    two level counts; meant for category columns.
    """
    both = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    return both.select(a).distinct().crossJoin(both.select(b).distinct())


def crosstab(df: DataFrame, a: str, b: str, count_col: str = "n") -> DataFrame:
    """Two-way counts over rows with both values non-null; absent cells are 0."""
    both = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    counts = both.groupBy(a, b).agg(F.count(F.lit(1)).alias(count_col))
    grid = observed_levels_grid(both, a, b)
    return grid.join(counts, [a, b], "left").fillna(0, subset=[count_col])


def crosstab_margins(df: DataFrame, a: str, b: str, count_col: str = "n", total: str = "All") -> DataFrame:
    """``crosstab`` plus ``All`` row, column and grand totals (from a cube)."""
    both = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    cells = crosstab(both, a, b, count_col)
    margins = (
        both.cube(a, b)
        .agg(F.count(F.lit(1)).alias(count_col), F.grouping(a).alias("_ga"), F.grouping(b).alias("_gb"))
        .where((F.col("_ga") == 1) | (F.col("_gb") == 1))
        .select(
            F.when(F.col("_ga") == 1, F.lit(total)).otherwise(F.col(a)).alias(a),
            F.when(F.col("_gb") == 1, F.lit(total)).otherwise(F.col(b)).alias(b),
            count_col,
        )
    )
    return cells.unionByName(margins)


def expected_frequencies(df: DataFrame, a: str, b: str) -> DataFrame:
    """Observed and independence-expected counts for every cell of the ``a`` × ``b`` table."""
    cells = crosstab(df, a, b, "observed")
    rows_ = cells.groupBy(a).agg(F.sum("observed").alias("_row"))
    cols_ = cells.groupBy(b).agg(F.sum("observed").alias("_col"))
    total = cells.agg(F.sum("observed").alias("_total"))
    return (
        cells.join(rows_, a).join(cols_, b).crossJoin(bounded(total))
        .withColumn("expected", F.col("_row") * F.col("_col") / F.col("_total"))
        .select(a, b, "observed", "expected")
    )


QUARTILES = [0.25, 0.5, 0.75]


def quartile_columns(quantiles: str = "quantiles") -> list[Column]:
    return [F.col(quantiles)[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))]


def describe_numeric(df: DataFrame, value: str) -> DataFrame:
    """n, mean, sample deviation, min, linear-interpolated quartiles and max of non-null values."""
    moments = df.agg(F.count(value).alias("n"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("std"))
    return _with_quartiles(df, value, moments).select("n", "mean", "std", "min", *quartile_columns(), "max")


def _with_quartiles(df: DataFrame, value: str, moments: DataFrame) -> DataFrame:
    """Add ``min, quantiles, max`` to a one-row table; null when there are no values."""
    found = ordering.quantiles(df, value, QUARTILES).drop("n")
    return moments.join(bounded(found), F.lit(True), "left")


def corrected_moments(n: Column, g1: Column, g2: Column, std: Column) -> tuple[Column, Column]:
    """Bias-corrected skewness G1 and excess kurtosis G2 from population g1 and g2.

    Null for n < 3 (skewness), n < 4 (kurtosis) and for a constant column.
    """
    n = n.cast("double")
    constant = std.isNull() | (std == 0)
    skew = F.when((n >= 3) & ~constant, g1 * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when(
        (n >= 4) & ~constant, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))
    )
    return skew, kurt


def numeric_profile(df: DataFrame, value: str) -> DataFrame:
    """One-row profile: summary, range, coefficient of variation and corrected moments."""
    moments = df.agg(
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.skewness(value).alias("_g1"),
        F.kurtosis(value).alias("_g2"),
    )
    stats = _with_quartiles(df, value, moments)
    skew, kurt = corrected_moments(F.col("n"), F.col("_g1"), F.col("_g2"), F.col("std"))
    return stats.select(
        "n", "mean", "std", "min", *quartile_columns(), "max",
        (F.col("max") - F.col("min")).alias("range"),
        F.try_divide(F.col("std"), F.col("mean")).alias("cv"),
        skew.alias("skewness"),
        kurt.alias("kurtosis"),
    )


def box_summary(df: DataFrame, value: str, by: str) -> DataFrame:
    """Box-plot numbers per ``by`` value with Tukey whiskers at 1.5 IQR.

    The rows are read once, to count each different value of a group; the
    quartiles, whisker ends and outliers all come from these counts.
    """
    counts = checkpointed(df.groupBy(by, value).agg(F.count(F.lit(1)).alias("_rows")))
    stats = ordering.count_quantiles(counts, value, "_rows", QUARTILES, [by]).select(
        by, "n", "min", *quartile_columns(), "max")
    v, reach = F.col(value), 1.5 * (F.col("q3") - F.col("q1"))
    placed = counts.where(v.isNotNull()).join(bounded(stats), by)
    inside = v.between(F.col("q1") - reach, F.col("q3") + reach)
    whiskers = placed.groupBy(by).agg(
        F.min(F.when(v >= F.col("q1") - reach, v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("q3") + reach, v)).alias("upper_whisker"),
        F.sum(F.when(inside, 0).otherwise(F.col("_rows"))).alias("n_outliers"),
    )
    found = counts.select(by).distinct().join(stats, by, "left").join(whiskers, by, "left").fillna(0, ["n", "n_outliers"])
    return found.select(by, "n", "min", "q1", "median", "q3", "max", "lower_whisker", "upper_whisker", "n_outliers")


DISTRIBUTION = ["category_column", "number_column", "label"]


def label_value_counts(df: DataFrame, categories: Sequence[str], numbers: Sequence[str],
                       max_labels: int = 10, other: str = "Other") -> DataFrame:
    """Rows per category column, number column, label and value: ``*DISTRIBUTION, value, rows``.

    Labels beyond the ``max_labels`` commonest of a category column (by rows,
    ties by label) and nulls are lumped into ``other`` once.  ``df`` is read once,
    whatever the number of columns; labels are lumped after counting.
    """
    labels = F.array(*[F.struct(F.lit(c).alias("category_column"), F.col(c).cast("string").alias("label")) for c in categories])
    values = F.array(*[F.struct(F.lit(c).alias("number_column"), F.col(c).cast("double").alias("value")) for c in numbers])
    long = df.select(F.inline(labels), values.alias("_values")).select("category_column", "label", F.inline("_values"))
    counts = checkpointed(long.groupBy(*DISTRIBUTION, "value").agg(F.count(F.lit(1)).alias("rows")))
    label_rows = counts.where((F.col("number_column") == numbers[0]) & F.col("label").isNotNull()).groupBy(
        "category_column", "label").agg(F.sum("rows").alias("_rows"))
    order = Window.partitionBy("category_column").orderBy(F.desc("_rows"), F.asc("label"))
    kept = label_rows.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= max_labels)
    kept = kept.select("category_column", "label", F.col("label").alias("_kept"))
    lumped = counts.join(bounded(kept), ["category_column", "label"], "left").withColumn(
        "label", F.coalesce("_kept", F.lit(other)))
    return lumped.groupBy(*DISTRIBUTION, "value").agg(F.sum("rows").alias("rows"))


def label_distributions(counts: DataFrame) -> DataFrame:
    """``*DISTRIBUTION, n, min, q1, median, q3, max`` of :func:`label_value_counts` rows, labels without values included."""
    stats = ordering.count_quantiles(counts, "value", "rows", QUARTILES, DISTRIBUTION)
    found = counts.select(*DISTRIBUTION).distinct().join(stats, DISTRIBUTION, "left").fillna(0, ["n"])
    return found.select(*DISTRIBUTION, "n", "min", *quartile_columns(), "max")


def label_densities(counts: DataFrame, bins: int = 20) -> DataFrame:
    """:func:`label_distributions` with ``bin_start, bin_width, bin_counts`` of equally wide bins.

    The bins span a number column's smallest to largest value over all rows, so
    labels can be compared; the largest value lies in the last bin.
    """
    counts = checkpointed(counts)
    ranges = counts.groupBy("number_column").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    width = F.col("_hi") - F.col("_lo")
    place = F.floor(F.round(bins * (F.col("value") - F.col("_lo")) / width, 9))
    placed = counts.join(bounded(ranges), "number_column").withColumn(
        "_bin", F.when(F.col("value").isNotNull(), F.when(width == 0, 0).otherwise(F.least(place, F.lit(bins - 1)))))
    per_bin = [F.sum(F.when(F.col("_bin") == i, F.col("rows")).otherwise(0)) for i in range(bins)]
    binned = placed.groupBy(*DISTRIBUTION, "_lo", "_hi").agg(F.array(*per_bin).alias("bin_counts"))
    return label_distributions(counts).join(binned, DISTRIBUTION).select(
        *DISTRIBUTION, "n", "min", "q1", "median", "q3", "max",
        F.col("_lo").alias("bin_start"), (width / bins).alias("bin_width"), "bin_counts")


def category_distributions(df: DataFrame, value: str, category_columns: Sequence[str],
                           max_labels: int = 10, other: str = "Other") -> DataFrame:
    """Distribution of ``value`` within each label of each category column: one row per (column_name, label)."""
    found = label_distributions(label_value_counts(df, category_columns, [value], max_labels, other))
    return found.drop("number_column").withColumnRenamed("category_column", "column_name")


def value_histogram(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-null value of ``column``, in value order."""
    return (
        df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("count")).orderBy(column)
    )


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (rank error about 1/accuracy) as ``p, value`` rows."""
    q = df.where(F.col(value).isNotNull()).agg(
        F.percentile_approx(F.col(value), F.array(*[F.lit(float(p)) for p in probs]), accuracy).alias("_q")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_q").alias("value"))
    return q.select(F.inline(pairs))


def approx_distinct_per_key(df: DataFrame, key: str, value: str, rsd: float = 0.02,
                            out_col: str = "distinct") -> DataFrame:
    """HyperLogLog++ estimate of distinct ``value`` per ``key`` plus exact rows."""
    return df.groupBy(key).agg(
        F.approx_count_distinct(value, rsd).alias(out_col), F.count(F.lit(1)).alias("n_rows")
    )
