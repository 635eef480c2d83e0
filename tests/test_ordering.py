"""Running totals, ranks and quantiles over many tasks against plain Python."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.operators import ordering


def test_running_total_over_many_partitions(spark):
    rng = random.Random(1)
    rows = list({rng.randint(0, 10**6): rng.randint(0, 5) for _ in range(3000)}.items())
    got = ordering.running_total(spark.createDataFrame(rows, "v long, n long").repartition(20), ["v"], F.col("n"))
    assert got.select(F.max("before")).first()[0] > 0
    found, total = {r.v: r.before for r in got.collect()}, 0
    for v, n in sorted(rows):
        assert found[v] == total
        total += n


def test_no_task_holds_all_values(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as if partitions were large
    try:
        placed = ordering.running_total(spark.range(100_000).selectExpr("id * 7919 % 100003 AS v"), ["v"])
        sizes = placed.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sizes.max() < 60_000


@pytest.mark.parametrize("by", [[], ["g"]])
def test_quantiles_match_numpy(spark, by):
    rng = random.Random(2)
    rows = [(rng.choice("ab"), rng.choice([None, 1.0, 2.0, round(rng.random(), 2)])) for _ in range(501)] + [("one", 5.0), ("none", None)]
    probs = [0, 0.1, 0.25, 0.5, 0.75, 1]
    got = ordering.quantiles(spark.createDataFrame(rows, "g string, v double"), "v", probs, by)
    for r in got.collect():
        values = [v for g, v in rows if v is not None and (not by or g == r.g)]
        assert (r.n, r.min, r.max) == (len(values), min(values), max(values))
        assert r.quantiles == pytest.approx(np.quantile(values, probs).tolist())
    assert got.count() == (3 if by else 1)
    assert ordering.quantiles(spark.createDataFrame([], "g string, v double"), "v", probs, by).count() == 0
