"""Table preparation jobs: typed loads, window extracts, cleaning and sampling.

Each job takes the folder holding the tables (and, where it writes, derives
its output folder from the shared working folder) and returns a DataFrame.
The SQL constants state the same results over the same tables.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketry import schemas
from basketry.operators import cleaning, dense_core, ranking, ratings, relational, sampling
from basketry.sources import files, tables

# --- typed loads and window extract ---------------------------------------

TYPED_PURCHASES_SQL = """
SELECT t_dat, customer_id, article_id,
       CASE WHEN isnan(price) THEN NULL ELSE price END AS price, sales_channel_id
FROM purchases
"""


def load_purchases_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases read with the declared schema; NaN prices become null."""
    return tables.purchases(spark, data_dir)


WINDOW_EXTRACT_SQL = """
SELECT customer_id, article_id, t_dat FROM purchases
WHERE t_dat BETWEEN DATE '2020-01-01' AND DATE '2020-10-01'
"""


def extract_purchase_window(spark: SparkSession, purchases_path: str, output_path: str,
                            start: str = ratings.WINDOW_START, end: str = ratings.WINDOW_END) -> DataFrame:
    """Save the purchase rows dated ``start``..``end`` (inclusive) as a Parquet table.

    Output replaces earlier output at ``output_path``; the saved table is returned.
    """
    purchases = tables.read_typed(spark, purchases_path, schemas.PURCHASES)
    window = ratings.purchase_window(purchases, start, end).select("customer_id", "article_id", "t_dat")
    return files.save_table(window, output_path)


def purchase_window_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = files.job_dir(spark, "purchase_window", data_dir)
    return extract_purchase_window(spark, tables.table_path(data_dir, "purchases"), out)


# --- counts and best sellers ----------------------------------------------

PURCHASE_COUNTS_SQL = """
SELECT customer_id, article_id, count(*) AS count FROM purchases GROUP BY customer_id, article_id
"""


def purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.purchase_counts(tables.purchases(spark, data_dir))


TOP_ITEMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, article_id) AS INTEGER) AS rank, article_id, count
FROM (SELECT article_id, count(*) AS count FROM purchases GROUP BY article_id
      ORDER BY count DESC, article_id LIMIT 12)
"""


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.top_items(tables.purchases(spark, data_dir))


# --- cleaning ----------------------------------------------------------------

KEEP_ARTICLE_COLUMNS_SQL = f"SELECT {', '.join(schemas.KEPT_ARTICLE_COLUMNS)} FROM article_catalogue"


def keep_article_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.keep_columns(tables.article_catalogue(spark, data_dir), schemas.KEPT_ARTICLE_COLUMNS)


NOT_ACTIVE_SQL = """
SELECT customer_id, club_member_status FROM customer_profiles
WHERE club_member_status IS NULL OR club_member_status NOT IN ('ACTIVE')
"""


def filter_not_in_status(spark: SparkSession, data_dir: str, statuses=("ACTIVE",)) -> DataFrame:
    profiles = tables.customer_profiles(spark, data_dir)
    return cleaning.not_in(profiles, "club_member_status", statuses).select("customer_id", "club_member_status")


REPLACE_NONE_SQL = """
SELECT customer_id, FN, Active,
  CASE WHEN club_member_status = 'None' THEN 'NONE' ELSE club_member_status END AS club_member_status,
  CASE WHEN fashion_news_frequency = 'None' THEN 'NONE' ELSE fashion_news_frequency END AS fashion_news_frequency,
  age,
  CASE WHEN postal_code = 'None' THEN 'NONE' ELSE postal_code END AS postal_code
FROM customer_profiles
"""


def replace_none_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.replace_whole_value(tables.customer_profiles(spark, data_dir), "None", "NONE")


RECODE_STATUS_SQL = """
SELECT customer_id, CAST(CASE WHEN club_member_status IS NULL THEN 3
  WHEN club_member_status = 'LEFT CLUB' THEN 0 WHEN club_member_status = 'PRE-CREATE' THEN 1
  WHEN club_member_status = 'ACTIVE' THEN 2 END AS INTEGER) AS status_code
FROM customer_profiles
"""


def recode_member_status(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = tables.customer_profiles(spark, data_dir)
    coded = cleaning.recode(profiles, "club_member_status", cleaning.MEMBER_STATUS_CODES,
                            cleaning.MEMBER_STATUS_NULL_CODE, "status_code")
    return coded.select("customer_id", "status_code")


FILL_UNKNOWN_SQL = """
SELECT customer_id, FN, Active, coalesce(club_member_status, 'UNKNOWN') AS club_member_status,
  coalesce(fashion_news_frequency, 'UNKNOWN') AS fashion_news_frequency, age, postal_code
FROM customer_profiles
"""


def fill_unknown_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.fill_label(tables.customer_profiles(spark, data_dir),
                               ["club_member_status", "fashion_news_frequency"], "UNKNOWN")


DROP_INCOMPLETE_SQL = """
SELECT * FROM customer_profiles
WHERE customer_id IS NOT NULL AND FN IS NOT NULL AND Active IS NOT NULL AND club_member_status IS NOT NULL
  AND fashion_news_frequency IS NOT NULL AND age IS NOT NULL AND postal_code IS NOT NULL
"""


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_incomplete(tables.customer_profiles(spark, data_dir))


FIRST_PRICE_SQL = """
WITH p AS (SELECT article_id, t_dat, CASE WHEN isnan(price) THEN NULL ELSE price END AS price FROM purchases)
SELECT article_id, price FROM (
  SELECT article_id, price,
    row_number() OVER (PARTITION BY article_id ORDER BY t_dat, price ASC NULLS LAST) AS rk FROM p)
WHERE rk = 1
"""


def first_price_per_article(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.first_price_per_article(tables.purchases(spark, data_dir))


LUMP_COLOURS_SQL = """
WITH kept AS (
  SELECT colour_group_name FROM article_catalogue WHERE colour_group_name IS NOT NULL
  GROUP BY colour_group_name ORDER BY count(*) DESC, colour_group_name LIMIT 10)
SELECT a.article_id, coalesce(k.colour_group_name, 'Other') AS colour_lumped
FROM article_catalogue a LEFT JOIN kept k ON a.colour_group_name = k.colour_group_name
"""


def lump_categories(spark: SparkSession, data_dir: str, num: int = 10) -> DataFrame:
    catalogue = tables.article_catalogue(spark, data_dir)
    return cleaning.lump_top_labels(catalogue, "colour_group_name", num, "colour_lumped").select(
        "article_id", "colour_lumped"
    )


# --- joins -------------------------------------------------------------------

JOIN_ENRICH_SQL = """
SELECT p.t_dat, p.customer_id, p.article_id,
  CASE WHEN isnan(p.price) THEN NULL ELSE p.price END AS price, p.sales_channel_id,
  c.age, c.club_member_status, c.fashion_news_frequency, a.index_group_name, a.colour_group_name
FROM purchases p
LEFT JOIN customer_profiles c ON p.customer_id = c.customer_id
LEFT JOIN article_catalogue a ON p.article_id = a.article_id
"""


def join_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.enrich(
        tables.purchases(spark, data_dir),
        [
            (tables.customer_profiles(spark, data_dir), "customer_id",
             ["age", "club_member_status", "fashion_news_frequency"]),
            (tables.article_catalogue(spark, data_dir), "article_id", ["index_group_name", "colour_group_name"]),
        ],
    ).select("t_dat", "customer_id", "article_id", "price", "sales_channel_id", "age",
             "club_member_status", "fashion_news_frequency", "index_group_name", "colour_group_name")


COVERAGE_AUDIT_SQL = """
WITH w AS (SELECT * FROM purchases WHERE t_dat BETWEEN DATE '2020-01-01' AND DATE '2020-10-01'),
buyers AS (SELECT DISTINCT customer_id FROM w),
members AS (SELECT DISTINCT customer_id FROM customer_profiles),
sold AS (SELECT DISTINCT article_id FROM w),
listed AS (SELECT DISTINCT article_id FROM article_catalogue)
SELECT
  (SELECT count(*) FROM members WHERE customer_id NOT IN (SELECT customer_id FROM buyers)) AS customers_without_purchase,
  (SELECT count(*) FROM members WHERE customer_id NOT IN (SELECT customer_id FROM buyers))
    + (SELECT count(*) FROM buyers WHERE customer_id NOT IN (SELECT customer_id FROM members)) AS ids_one_side,
  (SELECT count(*) FROM listed WHERE article_id NOT IN (SELECT article_id FROM sold)) AS unsold_articles,
  (SELECT count(*) FROM sold WHERE article_id NOT IN (SELECT article_id FROM listed)) AS unknown_articles_sold
"""


def catalogue_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    window = ratings.purchase_window(tables.purchases(spark, data_dir))
    return relational.coverage_audit(
        window, tables.customer_profiles(spark, data_dir), tables.article_catalogue(spark, data_dir)
    )


# --- sampling ----------------------------------------------------------------

SAMPLE_SEED = 42


def sample_fraction(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = SAMPLE_SEED) -> DataFrame:
    return sampling.sample_rows(tables.purchases(spark, data_dir), fraction, seed)


def sample_customers_history(spark: SparkSession, data_dir: str, n: int = 100, seed: int = SAMPLE_SEED) -> DataFrame:
    return sampling.sample_key_history(tables.purchases(spark, data_dir), "customer_id", n, seed)


DROP_LEAST_POPULAR_SQL = """
WITH c AS (SELECT article_id, count(*) AS n FROM purchases GROUP BY article_id),
t AS (SELECT quantile_cont(n, 0.25) AS threshold FROM c)
SELECT p.t_dat, p.customer_id, p.article_id,
  CASE WHEN isnan(p.price) THEN NULL ELSE p.price END AS price, p.sales_channel_id
FROM purchases p JOIN c USING (article_id) CROSS JOIN t WHERE c.n > t.threshold
"""


def drop_least_popular(purchases: DataFrame, p: float = 0.25) -> DataFrame:
    """Purchases of articles whose row count is above the ``p``-quantile of article counts."""
    counts = ranking.item_counts(purchases, "article_id", "_n")
    threshold = counts.agg(F.percentile(F.col("_n"), F.lit(p)).alias("_threshold"))
    keep = counts.crossJoin(ranking.bounded(threshold)).where(F.col("_n") > F.col("_threshold")).select("article_id")
    return purchases.join(keep, "article_id", "left_semi")


def drop_least_popular_articles(spark: SparkSession, data_dir: str, p: float = 0.25) -> DataFrame:
    return drop_least_popular(tables.purchases(spark, data_dir), p).select(*schemas.PURCHASES.fieldNames())


# --- sinks ---------------------------------------------------------------------

CSV_ROUNDTRIP_SQL = TYPED_PURCHASES_SQL


def csv_sink_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases written as header CSV (replacing earlier output) and read back typed."""
    out = os.path.join(files.job_dir(spark, "purchases_csv", data_dir), "purchases")
    return files.csv_roundtrip(tables.purchases(spark, data_dir), out, schemas.PURCHASES)


SUBMISSION_SINK_SQL = """
SELECT count(*) AS rows_read, count(DISTINCT customer_id) AS distinct_customers FROM scoring_targets
"""


def submission_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scoring targets in the submission format and count the rows read back."""
    out = os.path.join(files.job_dir(spark, "submission", data_dir), "submission.csv")
    back, _ = files.write_submission(tables.scoring_targets(spark, data_dir), out)
    return back.agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_distinct("customer_id").alias("distinct_customers")
    )


def compressed_stamped_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the submission gzip-compressed under a ``dd-MM-yyyy_HH`` stamped name."""
    folder = files.job_dir(spark, "stamped_submission", data_dir)
    stamp, _, back = files.write_stamped_submission(tables.scoring_targets(spark, data_dir), folder)
    return back.agg(F.lit(stamp).alias("stamp"), F.count(F.lit(1)).alias("rows"))


# --- the cleaned dataset --------------------------------------------------------------

CLEAN_PURCHASES_SQL = """
SELECT t_dat, customer_id, coalesce(a.article_id, b.article_id) AS article_id,
  CASE WHEN isnan(price) THEN NULL ELSE price END AS price, sales_channel_id
FROM purchases p
LEFT JOIN (SELECT DISTINCT article_id FROM article_catalogue) a ON a.article_id = p.article_id
LEFT JOIN (SELECT DISTINCT article_id FROM article_catalogue) b ON b.article_id = '0' || p.article_id
WHERE a.article_id IS NOT NULL OR b.article_id IS NOT NULL
"""

UNKNOWN_ARTICLE = "article_id is not in the catalogue"


@dataclass
class CleanDataset:
    """The cleaned tables, the rows set aside, and how many rows went where."""

    purchases: DataFrame
    customer_profiles: DataFrame
    article_catalogue: DataFrame
    quarantined: DataFrame
    counts: DataFrame


def clean_dataset(purchases: DataFrame, profiles: DataFrame, catalogue: DataFrame, out_dir: str) -> CleanDataset:
    """Write the cleaned tables to ``out_dir`` under their usual names, so that every job can read them from there.

    * Purchases: an article id that lost its leading zero gets it back.  Rows
      whose article is still unknown go, unchanged and with a reason, to
      ``quarantined_purchases``; all others are kept as they are, repeats, null
      prices and unknown buyers included.
    * Profiles: the label ``None`` is spelt ``NONE``.
    * Catalogue: only the columns that analyses and models use.

    ``clean_counts`` holds the numbers of input, mended, returned and quarantined
    rows, taken while the purchases are written.
    """
    spark = purchases.sparkSession
    path = {name: tables.table_path(out_dir, name) for name in (*schemas.TABLES, "quarantined_purchases", "clean_counts")}
    matched = cleaning.match_ids(purchases, catalogue, "article_id")
    found = F.col("matched").isNotNull()
    seen = Observation("clean purchases")
    counted = matched.observe(
        seen,
        F.count(F.lit(1)).alias("input"),
        F.count(F.when(F.col("matched") != F.col("article_id"), 1)).alias("mended"),
        F.count(F.when(found, 1)).alias("returned"),
        F.count(F.when(~found, 1)).alias("quarantined"),
    )
    kept = counted.where(found).withColumn("article_id", F.col("matched")).select(*purchases.columns)
    kept = files.save_table(kept, path["purchases"])
    counts = files.save_table(
        spark.createDataFrame([tuple(seen.get[c] for c in ("input", "mended", "returned", "quarantined"))],
                              "input bigint, mended bigint, returned bigint, quarantined bigint"), path["clean_counts"])
    aside = matched.where(~found).select(*purchases.columns, F.lit(UNKNOWN_ARTICLE).alias("reason"))
    return CleanDataset(
        kept,
        files.save_table(cleaning.replace_whole_value(profiles, "None", "NONE"), path["customer_profiles"]),
        files.save_table(cleaning.keep_columns(catalogue, schemas.KEPT_ARTICLE_COLUMNS), path["article_catalogue"]),
        files.save_table(aside, path["quarantined_purchases"]),
        counts,
    )


def clean_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned purchases, after all cleaned tables are written."""
    return clean_dataset(
        tables.purchases(spark, data_dir), tables.customer_profiles(spark, data_dir), tables.article_catalogue(spark, data_dir),
        files.job_dir(spark, "clean_dataset", data_dir)).purchases


def dense_core_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase counts of customers and articles with at least five partners each.

    Similarity and factorisation models learn little from the rest.
    """
    return dense_core.dense_core(ratings.purchase_counts(tables.purchases(spark, data_dir)))
