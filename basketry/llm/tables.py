"""Reading a corpus folder, and keys that tell its rows apart."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources import files


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def row_key() -> Column:
    """A 64-bit key of a document's id and text; rows equal in both share it."""
    return F.xxhash64(F.col("doc_id"), F.col("text"))


def save(df: DataFrame, name: str) -> DataFrame:
    """Write a stage to the shared folder and read it back: later steps start from files."""
    spark = df.sparkSession
    path = f"{files.shared_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
