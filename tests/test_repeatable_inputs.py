"""Folds inside a split, exact text in CSV files, and versions of replaced inputs."""

from pyspark.sql import functions as F

from basketry.operators import ratings
from basketry.sources import files


def test_every_fold_of_a_split_is_filled(spark):
    pairs = spark.range(5000).select(F.col("id").alias("user"), (F.col("id") % 7).alias("item"))
    train = ratings.split_by_hash(pairs, ["user", "item"], 0.8, 42).filter("part = 'train'")
    sizes = [r["count"] for r in ratings.fold_by_hash(train, ["user", "item"], 5, 42).groupBy("fold").count().collect()]
    assert len(sizes) == 5 and min(sizes) > 600


def test_csv_keeps_outer_spaces(spark, tmp_path):
    rows = [(" c1 ", " 0123 4 "), ("c2", "\t5")]
    df = spark.createDataFrame(rows, "customer_id string, prediction string")
    back = files.csv_roundtrip(df, f"{tmp_path}/out", df.schema)
    assert sorted(tuple(r) for r in back.collect()) == rows


def test_version_follows_the_files(spark, tmp_path):
    path = f"{tmp_path}/table"
    spark.range(5).write.parquet(path)
    before = files.input_version(spark, path)
    assert files.input_version(spark, path) == before
    spark.range(6).write.mode("overwrite").parquet(path)
    assert files.input_version(spark, path) != before
