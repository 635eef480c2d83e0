"""Running totals from a purchase stream: exact against pandas, across failures and restarts.

The purchase rows are made up for the tests: repeated rows, null prices, a
day whose every price is null, and rows for old days arriving in later files.
"""

import datetime as dt
import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from basketry.streaming import running_totals as rt

D = dt.date
ARROW_SCHEMA = pa.schema([
    ("t_dat", pa.date32()), ("customer_id", pa.string()), ("article_id", pa.string()),
    ("price", pa.float64()), ("sales_channel_id", pa.int32()),
])

# Four arrival files; later files carry older days (late rows).
ARRIVALS = [
    [(D(2020, 9, 20), "c1", "0001", 0.01, 1), (D(2020, 9, 20), "c1", "0001", 0.01, 1),
     (D(2020, 9, 21), "c2", "0002", None, 2)],
    [(D(2020, 9, 22), "c1", "0003", 0.03, 2), (D(2020, 9, 22), "c3", "0001", 0.02, 1),
     (D(2020, 9, 23), "c4", "0004", None, 1)],
    [(D(2020, 9, 1), "c1", "0001", 0.05, 1), (D(2020, 9, 23), "c4", "0004", None, 1),
     (D(2020, 9, 20), "c2", "0002", 0.04, 1)],
    [(D(2019, 1, 1), "c5", "0005", 0.5, 2), (D(2020, 9, 21), "c2", "0002", None, 2),
     (D(2020, 9, 22), "c1", "0003", 0.03, 2), (D(2020, 9, 20), "c6", "0010", 0.01, 1)],
]


def _land(folder, index):
    """Write arrival file ``index`` atomically into ``folder``."""
    rows = ARRIVALS[index]
    table = pa.table(list(zip(*rows)), schema=ARROW_SCHEMA)
    tmp = os.path.join(os.path.dirname(folder), f".part-{index}.parquet")
    pq.write_table(table, tmp)
    os.rename(tmp, os.path.join(folder, f"part-{index}.parquet"))


def _all_rows(upto=len(ARRIVALS)):
    rows = [r for f in ARRIVALS[:upto] for r in f]
    return pd.DataFrame(rows, columns=[f.name for f in ARROW_SCHEMA])


def _layout():
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    return landing, os.path.join(root, "table"), os.path.join(root, "checkpoint")


def _pairs(df):
    return sorted(tuple(r) for r in df.itertuples(index=False))


def _expected_pair_counts(pdf):
    return _pairs(pdf.groupby(["customer_id", "article_id"]).size().rename("count").reset_index())


def _actual(spark, totals, table):
    pdf = rt.current_totals(spark, totals, table).toPandas()
    return _pairs(pdf[list(totals.keys) + [m for m, _ in totals.measures]])


def test_counts_survive_a_failed_batch(spark):
    landing, table, checkpoint = _layout()
    for i in range(len(ARRIVALS)):
        _land(landing, i)
    write = rt.batch_writer(rt.PAIR_COUNTS, table)
    seen = []

    def crash_after_writing_batch_two(batch, batch_id):
        write(batch, batch_id)
        seen.append(batch_id)
        if batch_id == 2:
            raise RuntimeError("simulated executor loss after the delta was written")

    stream = rt.read_purchase_stream(spark, landing, max_files_per_trigger=1)
    query = rt.start(stream, crash_after_writing_batch_two, checkpoint)
    with pytest.raises(Exception):
        query.awaitTermination()
    assert seen == [0, 1, 2]
    rt.run_to_end(rt.read_purchase_stream(spark, landing, max_files_per_trigger=1),
                  rt.PAIR_COUNTS, table, checkpoint)
    assert _actual(spark, rt.PAIR_COUNTS, table) == _expected_pair_counts(_all_rows())


def test_restart_picks_up_new_files_once(spark):
    landing, table, checkpoint = _layout()
    _land(landing, 0)
    _land(landing, 1)
    rt.run_to_end(rt.read_purchase_stream(spark, landing, 1), rt.PAIR_COUNTS, table, checkpoint)
    assert _actual(spark, rt.PAIR_COUNTS, table) == _expected_pair_counts(_all_rows(2))
    # A rerun with nothing new changes nothing.
    rt.run_to_end(rt.read_purchase_stream(spark, landing, 1), rt.PAIR_COUNTS, table, checkpoint)
    assert _actual(spark, rt.PAIR_COUNTS, table) == _expected_pair_counts(_all_rows(2))
    assert rt.compact(spark, rt.PAIR_COUNTS, table) is not None
    _land(landing, 2)
    _land(landing, 3)
    rt.run_to_end(rt.read_purchase_stream(spark, landing, 1), rt.PAIR_COUNTS, table, checkpoint)
    assert _actual(spark, rt.PAIR_COUNTS, table) == _expected_pair_counts(_all_rows())


def test_daily_channel_totals_take_late_rows_and_keep_null_revenue(spark):
    landing, table, checkpoint = _layout()
    for i in range(len(ARRIVALS)):
        _land(landing, i)
    rt.run_to_end(rt.read_purchase_stream(spark, landing, 2), rt.DAILY_CHANNEL_TOTALS, table, checkpoint)
    out = rt.current_totals(spark, rt.DAILY_CHANNEL_TOTALS, table).toPandas()
    pdf = _all_rows()
    exp = pdf.groupby(["t_dat", "sales_channel_id"]).agg(n=("price", "size"), revenue=("price", "sum"),
                                                         priced=("price", "count")).reset_index()
    assert len(out) == len(exp)
    merged = exp.merge(out, on=["t_dat", "sales_channel_id"], suffixes=("_exp", ""))
    assert len(merged) == len(exp)
    assert (merged["n"] == merged["n_exp"]).all()
    priced = merged["priced"] > 0
    assert merged.loc[~priced, "revenue"].isna().all()
    assert (merged.loc[priced, "revenue"] - merged.loc[priced, "revenue_exp"]).abs().max() < 1e-12
    late = merged[merged["t_dat"] == D(2020, 9, 1)]
    assert late["n"].tolist() == [1]


def test_best_sellers_rank_ties_by_id(spark):
    landing, table, checkpoint = _layout()
    for i in range(len(ARRIVALS)):
        _land(landing, i)
    rt.run_to_end(rt.read_purchase_stream(spark, landing), rt.ARTICLE_COUNTS, table, checkpoint)
    out = rt.best_sellers(spark, table, k=3).toPandas()
    counts = _all_rows().groupby("article_id").size().rename("count").reset_index()
    counts = counts.sort_values(["count", "article_id"], ascending=[False, True]).head(3)
    assert out["rank"].tolist() == [1, 2, 3]
    assert list(zip(out["article_id"], out["count"])) == list(zip(counts["article_id"], counts["count"]))
