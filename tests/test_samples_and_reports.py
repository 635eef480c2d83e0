"""Samples, splits, estimates and test tables, each against what pandas says about the same rows."""

import datetime as dt
import itertools
import math
import os
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from basketry.plans import features, preparation, profiles


@pytest.fixture(scope="module")
def plain(data_root):
    return lambda folder, name: pd.read_parquet(os.path.join(data_root, folder, f"{name}.parquet"))


def cells(rows):
    return Counter(tuple(None if v is None or v != v else v for v in row) for row in rows)


@pytest.mark.parametrize("n", [100, 7, -1])
def test_customer_sample_keeps_whole_histories(spark, data_root, plain, n):
    got = cells(map(tuple, preparation.sample_customers_history(spark, f"{data_root}/sf0.01", n).collect()))
    purchases = plain("sf0.01", "purchases")
    chosen = {row[1] for row in got}
    buyers = purchases["customer_id"].nunique()
    assert len(chosen) == (buyers if n < 0 else min(n, buyers))
    assert got == cells(purchases[purchases["customer_id"].isin(chosen)].itertuples(index=False, name=None))


def test_row_sample_is_like_the_table(spark, data_root, plain):
    got = profiles.sample_comparison(spark, f"{data_root}/sf0.1").toPandas().set_index("source")
    prices = plain("sf0.1", "purchases")["price"].dropna()
    full, sample = got.loc["full"], got.loc["sample"]
    expected = [len(prices), prices.mean(), prices.std(), prices.min(), *prices.quantile([0.25, 0.5, 0.75]), prices.max()]
    assert full[["n", "mean", "std", "min", "q1", "median", "q3", "max"]].tolist() == pytest.approx(expected)
    assert abs(sample.n - 0.01 * full.n) <= 4 * math.sqrt(0.01 * 0.99 * full.n)
    assert abs(sample["mean"] - full["mean"]) <= 4 * full["std"] / math.sqrt(sample.n)
    assert full["min"] <= sample["min"] <= sample["q1"] <= sample["median"] <= sample["q3"] <= sample["max"] <= full["max"]


def test_split_keeps_every_rating_once(spark, data_root, plain):
    got = features.train_test_split(spark, f"{data_root}/sf0.01").toPandas()
    counts = plain("sf0.01", "purchases").groupby(["customer_id", "article_id"]).size().rename("n").reset_index()
    counts["rating"] = counts["n"] / counts.groupby("customer_id")["n"].transform("mean")
    both = got.merge(counts, on=["customer_id", "article_id"], suffixes=("", "_expected"))
    assert len(got) == len(both) == len(counts)
    assert both["rating"].tolist() == pytest.approx(both["rating_expected"].tolist())
    assert set(got["part"]) == {"train", "test"}
    assert abs((got["part"] == "test").sum() - 0.2 * len(got)) <= 4 * math.sqrt(0.16 * len(got))


def test_estimates_lie_within_their_error(spark, data_root, plain):
    purchases = plain("sf0.1", "purchases")
    prices = purchases["price"].dropna()
    for r in profiles.approx_price_quantiles(spark, f"{data_root}/sf0.1").collect():
        assert (prices == r.value).any()
        assert (prices <= r.value).mean() >= r.p - 0.001 and (prices >= r.value).mean() >= 1 - r.p - 0.001
    days = purchases.groupby("t_dat")["customer_id"].agg(["nunique", "size"])
    got = profiles.approx_distinct_buyers_per_day(spark, f"{data_root}/sf0.1").collect()
    assert {r.t_dat: r.n_rows for r in got} == days["size"].to_dict()
    for r in got:
        buyers = days["nunique"][r.t_dat]
        assert abs(r.buyers - buyers) <= (2 if buyers < 20 else 0.1 * buyers)


def test_stamped_output(spark, data_root, plain):
    row = preparation.compressed_stamped_sink(spark, f"{data_root}/sf0.01").first()
    assert re.fullmatch(r"\d\d-\d\d-\d{4}_\d\d", row.stamp)
    assert abs(dt.datetime.strptime(row.stamp, "%d-%m-%Y_%H") - dt.datetime.now()) <= dt.timedelta(hours=2)
    assert row.rows == len(plain("sf0.01", "scoring_targets"))


def f_statistic(groups):
    """F, k and N of a one-way analysis of variance."""
    groups = [g for g in groups if len(g)]
    every = np.concatenate(groups)
    between = sum(len(g) * (g.mean() - every.mean()) ** 2 for g in groups)
    within = sum(((g - g.mean()) ** 2).sum() for g in groups)
    return (between / (len(groups) - 1)) / (within / (len(every) - len(groups))), len(groups), len(every)


def chi_square(a, b):
    """Chi-square, degrees of freedom and N of two label columns."""
    table = pd.crosstab(a, b).to_numpy()
    expected = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / table.sum()
    off, df = np.abs(table - expected), (table.shape[0] - 1) * (table.shape[1] - 1)
    return ((off - (np.minimum(0.5, off) if df == 1 else 0)) ** 2 / expected).sum(), df, table.sum()
