"""The cleaning job: every purchase row ends up in exactly one place, and the counts say where."""

import os
from collections import Counter

import pytest

from basketry.plans import preparation
from basketry.sources import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rows_are_returned_or_set_aside(spark, data_root, tmp_path, folder):
    data_dir = os.path.join(data_root, folder)
    purchases, catalogue = tables.purchases(spark, data_dir), tables.article_catalogue(spark, data_dir)
    done = preparation.clean_dataset(purchases, tables.customer_profiles(spark, data_dir), catalogue, str(tmp_path))
    known = {r.article_id for r in catalogue.collect()}
    kept, aside, mended = Counter(), Counter(), 0
    for row in map(tuple, purchases.collect()):
        a = row[2] if row[2] in known else f"0{row[2]}"
        mended += a != row[2] and a in known
        (kept if a in known else aside)[(*row[:2], a, *row[3:]) if a in known else row] += 1
    assert Counter(map(tuple, done.purchases.collect())) == kept
    assert Counter(tuple(r)[:-1] for r in done.quarantined.collect()) == aside
    assert tuple(done.counts.first()) == (purchases.count(), mended, kept.total(), aside.total())
    # the cleaned tables can be read like the raw ones
    assert tables.purchases(spark, str(tmp_path)).count() == kept.total()
    labels = {r[0] for r in done.customer_profiles.select("fashion_news_frequency").distinct().collect()}
    assert "None" not in labels and done.article_catalogue.count() == catalogue.count()


def test_exact_ids_win_over_mended_ones(spark, tmp_path):
    purchases = spark.createDataFrame([("1",), ("01",), ("001",), (" 1",), ("2",), ("",), (None,)], "article_id string")
    catalogue = spark.createDataFrame([("1",), ("01",), ("02",), ("0",)], "article_id string")
    got = preparation.cleaning.match_ids(purchases, catalogue, "article_id")
    assert {r.article_id: r.matched for r in got.collect()} == {
        "1": "1", "01": "01", "001": None, " 1": None, "2": "02", "": "0", None: None}
