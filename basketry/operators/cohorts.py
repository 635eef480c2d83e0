"""Customers followed by the month of their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def monthly_retention(purchases: DataFrame) -> DataFrame:
    """``cohort_month, months_since, n_customers, n_active, retention``, months without buyers included.

    A customer's months are one short set, so purchases are shuffled once; all that
    follows has a row per cohort and month.
    """
    month = F.trunc("t_dat", "month")
    buyers = purchases.groupBy("customer_id").agg(F.min(month).alias("cohort_month"), F.collect_set(month).alias("_months"))
    active = buyers.select("cohort_month", F.explode("_months").alias("_month")).groupBy("cohort_month", "_month").agg(
        F.count(F.lit(1)).alias("n_active"))
    seen = active.groupBy("cohort_month").agg(
        F.max(F.when(F.col("_month") == F.col("cohort_month"), F.col("n_active"))).alias("n_customers"))
    last = purchases.agg(F.max(month).alias("_last"))
    months = F.explode(F.sequence("cohort_month", "_last", F.expr("interval 1 month"))).alias("_month")
    grid = seen.crossJoin(F.broadcast(last)).select("cohort_month", "n_customers", months)
    n_active = F.coalesce("n_active", F.lit(0))
    return grid.join(active, ["cohort_month", "_month"], "left").select(
        "cohort_month", F.months_between("_month", "cohort_month").cast("int").alias("months_since"),
        "n_customers", n_active.alias("n_active"), (n_active / F.col("n_customers")).alias("retention"))
