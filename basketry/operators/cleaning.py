"""Projections, filters and value cleaning.

All of these are narrow transformations (no shuffle) except
``first_value_per_key`` and ``lump_top_labels``, which aggregate before any
join so that only one row per key crosses the network.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.ranking import bounded


def keep_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep ``columns`` in the given order and drop the rest."""
    return df.select(*columns)


def not_in(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` is not one of ``values``; a null counts as not in the list."""
    return df.where(~F.coalesce(F.col(column).isin(list(values)), F.lit(False)))


def replace_whole_value(df: DataFrame, old: str, new: str) -> DataFrame:
    """In every text column, a cell equal to ``old`` as a whole becomes ``new``."""
    text_cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.withColumns(
        {c: F.when(F.col(c) == F.lit(old), F.lit(new)).otherwise(F.col(c)) for c in text_cols}
    )


# Numeric codes of the membership status, and the code of a missing status.
MEMBER_STATUS_CODES = {"LEFT CLUB": 0, "PRE-CREATE": 1, "ACTIVE": 2}
MEMBER_STATUS_NULL_CODE = 3


def recode(df: DataFrame, column: str, mapping: Mapping[str, int], null_code: int | None,
           out_col: str, default: int | None = None) -> DataFrame:
    """Map labels of ``column`` to integers; null gets ``null_code``, unknown labels ``default``."""
    expr = F.when(F.col(column).isNull(), F.lit(null_code))
    for label, code in mapping.items():
        expr = expr.when(F.col(column) == F.lit(label), F.lit(code))
    expr = expr.otherwise(F.lit(default))
    return df.withColumn(out_col, expr.cast("int"))


def fill_label(df: DataFrame, columns: Sequence[str], label: str = "UNKNOWN") -> DataFrame:
    """Replace nulls in the text ``columns`` with ``label``."""
    return df.fillna(label, subset=list(columns))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with a value in every column (empty text counts as a value)."""
    return df.dropna(how="any")


def first_value_per_key(df: DataFrame, key: str, value: str, order: Sequence) -> DataFrame:
    """One row per ``key``: ``value`` of the first row in ``order``.

    ``order`` lists columns or expressions compared left to right, ascending.
    A partial ``min_by`` aggregate keeps one candidate per key per task.
    """
    sort_key = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    return df.groupBy(key).agg(F.min_by(F.col(value), sort_key).alias(value))


def first_price_per_article(purchases: DataFrame) -> DataFrame:
    """Each sold article's price on its earliest day, lowest non-null price first."""
    return first_value_per_key(
        purchases, "article_id", "price", ["t_dat", F.col("price").isNull(), "price"]
    )


def top_labels(df: DataFrame, column: str, num: int) -> DataFrame:
    """The ``num`` commonest non-null labels of ``column``, ties by ascending label."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.desc("_n"), F.asc(column)).limit(num).select(F.col(column).alias("_kept"))


def lump_top_labels(df: DataFrame, column: str, num: int = 10, out_col: str | None = None,
                    other: str = "Other") -> DataFrame:
    """Keep the ``num`` commonest labels; the rest, and nulls, become ``other`` (once)."""
    out_col = out_col or column
    kept = bounded(top_labels(df, column, num))
    return (
        df.join(kept, F.col(column) == F.col("_kept"), "left")
        .withColumn(out_col, F.coalesce(F.col("_kept"), F.lit(other)))
        .drop("_kept")
    )


def match_ids(rows: DataFrame, known: DataFrame, column: str, prefix: str = "0", out: str = "matched") -> DataFrame:
    """Add ``out``, the id of ``known`` that ``column`` means, or null.

    An id that is known as it is stays; another one matches if it is known once
    ``prefix`` is put before it, as ids lose a leading zero when read as
    numbers.  Ids are compared as exact text.  One lookup table serves both
    cases, so the rows are joined once.
    """
    ids = known.select(F.col(column).alias(out)).distinct()
    exact = ids.select(F.col(out).alias(column), out, F.lit(0).alias("_mended"))
    shortened = ids.where(F.col(out).startswith(prefix)).select(
        F.substring(out, len(prefix) + 1, 1 << 30).alias(column), out, F.lit(1).alias("_mended"))
    lookup = exact.unionByName(shortened).groupBy(column).agg(F.min_by(out, "_mended").alias(out))
    return rows.join(lookup, column, "left")
