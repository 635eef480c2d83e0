"""Id codebooks, binary article codes and quantile buckets.

Dense codes are assigned without a driver-side dictionary and without a
global single-partition window: the distinct ids are range-partitioned and
sorted, each row takes its position inside its partition, and per-partition
offsets (one row per partition) are added.  The numbered table is
checkpointed so that the sampled range bounds cannot change between uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.format import binary_digits, binary_text, bit_width
from basketry.operators.ranking import bounded
from basketry.sources.files import checkpointed

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def dense_codebook(df: DataFrame, column: str, start: int = 0, code_col: str = "code") -> DataFrame:
    """Distinct non-null values of ``column`` numbered ``start, start+1, ...`` in ascending order.

    Returns ``column, code_col`` (``code_col`` is a 32-bit integer).  The result
    is materialised in the checkpoint folder.
    """
    ordered = df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column)
    tagged = checkpointed(ordered.withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), _INDEX_BITS)
    index = F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    sizes = tagged.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        tagged.join(bounded(offsets.select("_p", "_off")), part == F.col("_p"))
        .select(column, (F.lit(start) + F.col("_off") + index).cast("int").alias(code_col))
    )


def encode(df: DataFrame, codebook: DataFrame, column: str, code_col: str) -> DataFrame:
    """Attach ``code_col`` from a ``(column, code)`` codebook."""
    return df.join(codebook.withColumnRenamed("code", code_col), column)


def decode(df: DataFrame, codebook: DataFrame, column: str, code_col: str) -> DataFrame:
    """Replace ``code_col`` by the id text from a ``(column, code)`` codebook."""
    return df.join(codebook.withColumnRenamed("code", code_col), code_col).drop(code_col)


def binary_codebook(df: DataFrame, column: str) -> DataFrame:
    """Number distinct values from 1 and spell each code in fixed-width binary.

    Returns ``column, code, code_text, bits`` where ``bits`` are the digits
    most significant first; the width is the bit length of the largest code,
    so the all-zero code stays free for values never seen.
    """
    codes = dense_codebook(df, column, start=1)
    width = codes.agg(bit_width(F.max("code")).alias("_w"))
    return (
        codes.crossJoin(bounded(width))
        .withColumn("code_text", binary_text("code", F.col("_w")))
        .withColumn("bits", binary_digits("code_text"))
        .select(column, "code", "code_text", "bits")
    )


def quantile_edges(df: DataFrame, column: str, n_buckets: int) -> DataFrame:
    """One row with the distinct inner edges of ``n_buckets`` equal-frequency buckets.

    Edges are exact, linearly interpolated quantiles of the non-null values;
    repeated edges are merged.
    """
    probs = [i / n_buckets for i in range(1, n_buckets)]
    edges = F.percentile(F.col(column).cast("double"), F.array(*[F.lit(p) for p in probs]))
    return df.where(F.col(column).isNotNull()).agg(F.array_distinct(edges).alias("_edges"))


def apply_buckets(df: DataFrame, column: str, edges: DataFrame, out_col: str = "bucket") -> DataFrame:
    """Right-closed bucket number: how many edges lie strictly below the value."""
    v = F.col(column).cast("double")
    bucket = F.when(v.isNotNull(), F.size(F.filter(F.col("_edges"), lambda e: e < v)))
    return df.crossJoin(bounded(edges)).withColumn(out_col, bucket.cast("int")).drop("_edges")


def quantile_buckets(df: DataFrame, column: str, n_buckets: int = 4, out_col: str = "bucket",
                     fit_on: DataFrame | None = None) -> DataFrame:
    """Cut ``column`` into ``n_buckets`` right-closed equal-frequency buckets.

    Edges come from ``fit_on`` when given (so scoring can reuse training
    edges), else from ``df`` itself.
    """
    edges = quantile_edges(fit_on if fit_on is not None else df, column, n_buckets)
    return apply_buckets(df, column, edges, out_col)


def feature_array(numeric: Sequence, bits: str | None = None):
    """Concatenate numeric columns and an optional integer bit array as ``array<double>``."""
    head = F.array(*[(F.col(c) if isinstance(c, str) else c).cast("double") for c in numeric])
    if bits is None:
        return head
    return F.concat(head, F.transform(F.col(bits), lambda b: b.cast("double")))
