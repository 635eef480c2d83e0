"""Row and customer sampling.

Row samples hash each row's place in its file: identical purchase rows are drawn
independently, and a seed gives the same rows however the files are split.  The
customer sample ranks distinct customers by a seeded hash, which gives every
customer the same chance whatever their number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.ratings import uniform_hash


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row of a table read from files independently with probability ``fraction``."""
    place = df.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return place.where(uniform_hash("_file", "_row", seed=seed) < fraction).drop("_file", "_row")


def sample_key_history(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """All rows of ``min(n, distinct keys)`` keys drawn uniformly; ``n = -1`` keeps every row."""
    if n < 0:
        return df
    chosen = (
        df.select(key).distinct()
        .withColumn("_u", uniform_hash(key, seed=seed))
        .orderBy("_u", key)
        .limit(n)
        .select(key)
    )
    return df.join(chosen, key, "left_semi").select(*df.columns)
