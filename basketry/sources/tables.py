"""Typed reads of the retail tables.

Tables are read with their declared schema, never inferred, so that ids stay
text with their leading zeros.  A NaN price (as pandas-written files carry for
missing values) is turned into SQL ``NULL`` at the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry import schemas


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def nan_to_null(df: DataFrame) -> DataFrame:
    fixes = {
        f.name: F.when(F.isnan(F.col(f.name)), F.lit(None)).otherwise(F.col(f.name))
        for f in df.schema.fields
        if f.dataType.typeName() == "double"
    }
    return df.withColumns(fixes) if fixes else df


# What the CSV reader puts in place of an empty cell before it becomes null; no text holds it.
EMPTY_CELL = "\u0000"


def read_typed(spark: SparkSession, path: str, schema, fmt: str | None = None) -> DataFrame:
    """Read ``path`` with a declared schema.

    ``fmt`` is ``parquet`` or ``csv``; by default it follows the path's suffix
    (a folder of CSV parts is read with ``fmt="csv"``).  CSV input must carry a
    header line; compressed parts are read like plain ones.  An empty cell is
    null, a quoted empty cell (``""``) is empty text.
    """
    if fmt is None:
        fmt = "csv" if ".csv" in os.path.basename(path.rstrip("/")) else "parquet"
    if fmt == "csv":
        df = (
            spark.read.schema(schema)
            .option("header", True)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .option("nullValue", EMPTY_CELL)
            .csv(path)
        )
    else:
        df = spark.read.schema(schema).parquet(path)
    return nan_to_null(df)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the four retail tables from ``base_dir`` with its schema."""
    return read_typed(spark, table_path(base_dir, name), schemas.TABLES[name], "parquet")


def purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "purchases")


def customer_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "customer_profiles")


def article_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "article_catalogue")


def scoring_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "scoring_targets")
