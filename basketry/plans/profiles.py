"""Exploration reports: frequencies, summaries, crosstabs and distributions.

Each report reads the tables from a folder and returns a small DataFrame; all
heavy work (scans, joins, grouping) runs on the executors and only the final
report rows are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import baskets, cleaning, cohorts, customer_value, profiling, ranking, ratings, relational
from basketry.sources import tables

STATUS, FREQUENCY = "club_member_status", "fashion_news_frequency"

# --- purchase key profiles --------------------------------------------------------

PURCHASE_KEY_COLUMNS = ["t_dat", "customer_id", "article_id", "sales_channel_id"]

FREQUENCY_SUMMARY_SQL = """
WITH v AS (
  SELECT 't_dat' AS column_name, CAST(t_dat AS VARCHAR) AS value FROM purchases
  UNION ALL SELECT 'customer_id', customer_id FROM purchases
  UNION ALL SELECT 'article_id', article_id FROM purchases
  UNION ALL SELECT 'sales_channel_id', CAST(sales_channel_id AS VARCHAR) FROM purchases),
c AS (SELECT column_name, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, count(*) AS n_keys, sum(n) / count(*) AS mean_count,
  min(n) AS min_count, max(n) AS max_count
FROM c GROUP BY column_name
"""


def univariate_frequency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.frequency_summary(tables.purchases(spark, data_dir), PURCHASE_KEY_COLUMNS)


PURCHASES_PER_DAY_SQL = """
SELECT t_dat, count(*) AS count, 100.0 * count(*) / (SELECT count(*) FROM purchases) AS percent
FROM purchases GROUP BY t_dat
"""


def purchases_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.frequency_table(tables.purchases(spark, data_dir), "t_dat")


FREQUENCY_EXTREMES_SQL = """
WITH c AS (SELECT article_id, count(*) AS count FROM purchases GROUP BY article_id)
SELECT 'most' AS extreme, article_id, count FROM c WHERE count = (SELECT max(count) FROM c)
UNION ALL
SELECT 'least', article_id, count FROM c WHERE count = (SELECT min(count) FROM c)
"""


def frequency_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = ranking.item_counts(tables.purchases(spark, data_dir))
    return profiling.frequency_extremes(counts, "article_id")


# --- price -------------------------------------------------------------------------

PRICE_PROFILE_SQL = """
SELECT count(price) AS n, avg(price) AS mean, stddev_samp(price) AS std, min(price) AS min,
  quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS q3,
  max(price) AS max, max(price) - min(price) AS range, stddev_samp(price) / avg(price) AS cv,
  skewness(price) AS skewness, kurtosis(price) AS kurtosis
FROM purchases WHERE price IS NOT NULL AND NOT isnan(price)
"""


def price_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.numeric_profile(tables.purchases(spark, data_dir), "price")


BOX_SUMMARY_SQL = """
WITH p AS (SELECT sales_channel_id, CASE WHEN isnan(price) THEN NULL ELSE price END AS price FROM purchases),
s AS (
  SELECT sales_channel_id, count(price) AS n, min(price) AS min, quantile_cont(price, 0.25) AS q1,
    quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS q3, max(price) AS max
  FROM p GROUP BY sales_channel_id),
w AS (
  SELECT s.sales_channel_id,
    min(p.price) FILTER (WHERE p.price >= s.q1 - 1.5 * (s.q3 - s.q1)) AS lower_whisker,
    max(p.price) FILTER (WHERE p.price <= s.q3 + 1.5 * (s.q3 - s.q1)) AS upper_whisker
  FROM p JOIN s USING (sales_channel_id) GROUP BY s.sales_channel_id)
SELECT s.sales_channel_id, s.n, s.min, s.q1, s.median, s.q3, s.max, w.lower_whisker, w.upper_whisker,
  (SELECT count(*) FROM p WHERE p.sales_channel_id = s.sales_channel_id
     AND (p.price < w.lower_whisker OR p.price > w.upper_whisker)) AS n_outliers
FROM s JOIN w USING (sales_channel_id)
"""


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.box_summary(tables.purchases(spark, data_dir), "price", "sales_channel_id")


CATEGORY_DISTRIBUTIONS_SQL = """
WITH j AS (
  SELECT CASE WHEN isnan(p.price) THEN NULL ELSE p.price END AS price, a.index_group_name, a.colour_group_name
  FROM purchases p LEFT JOIN article_catalogue a USING (article_id)),
v AS (
  SELECT 'index_group_name' AS column_name, index_group_name AS label, price FROM j
  UNION ALL SELECT 'colour_group_name', colour_group_name, price FROM j),
r AS (
  SELECT column_name, label, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, label) AS rk
  FROM v WHERE label IS NOT NULL GROUP BY column_name, label),
l AS (
  SELECT v.column_name, coalesce(r.label, 'Other') AS label, v.price
  FROM v LEFT JOIN r ON v.column_name = r.column_name AND v.label = r.label AND r.rk <= 10)
SELECT column_name, label, count(price) AS n, min(price) AS min, quantile_cont(price, 0.25) AS q1,
  quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS q3, max(price) AS max
FROM l GROUP BY column_name, label
"""


def category_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = relational.enrich(
        tables.purchases(spark, data_dir).select("article_id", "price"),
        [(tables.article_catalogue(spark, data_dir), "article_id", ["index_group_name", "colour_group_name"])],
    )
    return profiling.category_distributions(joined, "price", ["index_group_name", "colour_group_name"])


DENSITY_CATEGORIES = ["sales_channel_id", "club_member_status", "fashion_news_frequency", "index_group_name", "colour_group_name"]
DENSITY_NUMBERS = ["price", "age"]

CATEGORY_DENSITY_SQL = f"""
WITH j AS (
  SELECT CAST(sales_channel_id AS VARCHAR) AS sales_channel_id, club_member_status, fashion_news_frequency,
    index_group_name, colour_group_name, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, CAST(age AS DOUBLE) AS age
  FROM purchases LEFT JOIN customer_profiles USING (customer_id) LEFT JOIN article_catalogue USING (article_id)),
l AS ({" UNION ALL ".join(f"SELECT '{c}' AS category_column, {c} AS label, price, age FROM j" for c in DENSITY_CATEGORIES)}),
k AS (
  SELECT category_column, label, row_number() OVER (PARTITION BY category_column ORDER BY count(*) DESC, label) AS place
  FROM l WHERE label IS NOT NULL GROUP BY category_column, label),
g AS (
  SELECT l.category_column, coalesce(k.label, 'Other') AS label, price, age
  FROM l LEFT JOIN k ON l.category_column = k.category_column AND l.label = k.label AND k.place <= 10),
v AS ({" UNION ALL ".join(f"SELECT category_column, '{n}' AS number_column, label, {n} AS x FROM g" for n in DENSITY_NUMBERS)}),
r AS (SELECT number_column, min(x) AS lo, max(x) AS hi FROM v GROUP BY number_column),
b AS (
  SELECT v.*, lo, hi,
    CASE WHEN x IS NULL THEN NULL WHEN hi = lo THEN 0 ELSE least(19, floor(round(20 * (x - lo) / (hi - lo), 9))) END AS bin
  FROM v JOIN r USING (number_column))
SELECT category_column, number_column, label, count(x) AS n, min(x) AS min, quantile_cont(x, 0.25) AS q1,
  quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max, lo AS bin_start, (hi - lo) / 20 AS bin_width,
  [{", ".join(f"count(*) FILTER (WHERE bin = {i})" for i in range(20))}] AS bin_counts
FROM b GROUP BY category_column, number_column, label, lo, hi
"""


def category_number_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and bin counts of price and age within the labels of five category columns: the data of violin plots."""
    joined = relational.enrich(
        tables.purchases(spark, data_dir).select("customer_id", "article_id", "sales_channel_id", "price"),
        [(tables.customer_profiles(spark, data_dir), "customer_id", ["club_member_status", "fashion_news_frequency", "age"]),
         (tables.article_catalogue(spark, data_dir), "article_id", ["index_group_name", "colour_group_name"])],
    )
    return profiling.label_densities(profiling.label_value_counts(joined, DENSITY_CATEGORIES, DENSITY_NUMBERS))


CUSTOMER_VALUE_SQL = """
WITH c AS (
  SELECT customer_id, max(t_dat) AS latest, count(DISTINCT t_dat) AS purchase_days,
    round(coalesce(sum(CASE WHEN isnan(price) THEN NULL ELSE price END), 0), 6) AS spend
  FROM purchases GROUP BY customer_id),
d AS (SELECT *, CAST(max(latest) OVER () - latest AS INTEGER) AS recency_days, count(*) OVER () AS n FROM c)
SELECT customer_id, recency_days, purchase_days, spend,
  CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n AS INTEGER) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // n AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // n AS INTEGER) AS spend_score
FROM d
"""


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buyer scored from 1 to 5 by how recently, on how many days and for how much they bought."""
    return customer_value.value_scores(tables.purchases(spark, data_dir))


APPROX_PRICE_PROBS = [0.01, 0.25, 0.5, 0.75, 0.99]


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_quantiles(tables.purchases(spark, data_dir), "price", APPROX_PRICE_PROBS)


def approx_distinct_buyers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_distinct_per_key(
        tables.purchases(spark, data_dir), "t_dat", "customer_id", out_col="buyers"
    )


SAMPLE_COMPARISON_FULL_SQL = """
SELECT 'full' AS source, count(price) AS n, avg(price) AS mean, stddev_samp(price) AS std, min(price) AS min,
  quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS q3,
  max(price) AS max
FROM purchases WHERE price IS NOT NULL AND NOT isnan(price)
"""


def sample_comparison(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Price summary of the whole table beside that of a Bernoulli row sample."""
    purchases = tables.purchases(spark, data_dir).select("price")
    full = profiling.describe_numeric(purchases, "price").select(F.lit("full").alias("source"), "*")
    drawn = purchases.sample(withReplacement=False, fraction=fraction, seed=seed)
    sample = profiling.describe_numeric(drawn, "price").select(F.lit("sample").alias("source"), "*")
    return full.unionByName(sample)


# --- customers -------------------------------------------------------------------------

CUSTOMER_ANALYSIS_SQL = """
WITH v AS (
  SELECT 'club_member_status' AS column_name, coalesce(club_member_status, 'UNKNOWN') AS value FROM customer_profiles
  UNION ALL SELECT 'fashion_news_frequency', coalesce(fashion_news_frequency, 'UNKNOWN') FROM customer_profiles
  UNION ALL SELECT 'age', CAST(age AS VARCHAR) FROM customer_profiles
  UNION ALL SELECT 'postal_code', postal_code FROM customer_profiles),
c AS (SELECT column_name, value, count(*) AS count FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, count, 100.0 * count / sum(count) OVER (PARTITION BY column_name) AS percent FROM c
"""


def customer_analysis(profiles: DataFrame) -> DataFrame:
    """Frequencies of status and news frequency (missing as UNKNOWN) and histograms of age and postal code."""
    filled = cleaning.fill_label(profiles, [STATUS, FREQUENCY], "UNKNOWN")
    counts = (
        profiling.long_values(filled, [STATUS, FREQUENCY, "age", "postal_code"])
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    totals = counts.groupBy("column_name").agg(F.sum("count").alias("_total"))
    return (
        counts.join(ranking.bounded(totals), "column_name")
        .withColumn("percent", 100.0 * F.col("count") / F.col("_total"))
        .drop("_total")
    )


def customer_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_analysis(tables.customer_profiles(spark, data_dir))


DISTINCT_VALUES_SQL = """
SELECT DISTINCT 'club_member_status' AS column_name, club_member_status AS value FROM customer_profiles
UNION ALL
SELECT DISTINCT 'fashion_news_frequency', fashion_news_frequency FROM customer_profiles
"""


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = tables.customer_profiles(spark, data_dir)
    return profiling.long_values(profiles, [STATUS, FREQUENCY]).distinct()


COUNT_AND_DISTINCT_SQL = """
WITH v AS (
  SELECT 'customer_id' AS column_name, customer_id AS value FROM customer_profiles
  UNION ALL SELECT 'FN', CAST(FN AS VARCHAR) FROM customer_profiles
  UNION ALL SELECT 'Active', CAST(Active AS VARCHAR) FROM customer_profiles
  UNION ALL SELECT 'club_member_status', club_member_status FROM customer_profiles
  UNION ALL SELECT 'fashion_news_frequency', fashion_news_frequency FROM customer_profiles
  UNION ALL SELECT 'age', CAST(age AS VARCHAR) FROM customer_profiles
  UNION ALL SELECT 'postal_code', postal_code FROM customer_profiles)
SELECT column_name, count(*) AS n_rows, count(value) AS n_non_null,
  count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_distinct
FROM v GROUP BY column_name
"""


def count_and_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.count_and_distinct(tables.customer_profiles(spark, data_dir))


def _catalogue_cardinality_sql() -> str:
    from basketry.schemas import ARTICLE_CATALOGUE

    parts = [
        f"SELECT '{f.name}' AS column_name, {i + 1} AS position, "
        f"count(DISTINCT {f.name}) + max(CASE WHEN {f.name} IS NULL THEN 1 ELSE 0 END) AS n_distinct "
        f"FROM article_catalogue"
        for i, f in enumerate(ARTICLE_CATALOGUE.fields)
    ]
    return (
        "WITH c AS (" + " UNION ALL ".join(parts) + ") "
        "SELECT column_name, CAST(position AS INTEGER) AS position, n_distinct, "
        "row_number() OVER (ORDER BY n_distinct, position) = 1 AS is_lowest FROM c"
    )


COLUMN_CARDINALITY_SQL = _catalogue_cardinality_sql()


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_cardinality(tables.article_catalogue(spark, data_dir))


CROSSTAB_SQL = """
WITH b AS (SELECT * FROM customer_profiles WHERE club_member_status IS NOT NULL AND fashion_news_frequency IS NOT NULL),
g AS (SELECT * FROM (SELECT DISTINCT club_member_status FROM b) CROSS JOIN (SELECT DISTINCT fashion_news_frequency FROM b)),
c AS (SELECT club_member_status, fashion_news_frequency, count(*) AS n FROM b GROUP BY ALL)
SELECT g.club_member_status, g.fashion_news_frequency, coalesce(c.n, 0) AS n
FROM g LEFT JOIN c USING (club_member_status, fashion_news_frequency)
"""


def crosstab_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.crosstab(tables.customer_profiles(spark, data_dir), STATUS, FREQUENCY)


CROSSTAB_MARGINS_SQL = CROSSTAB_SQL + """
UNION ALL
SELECT coalesce(club_member_status, 'All'), coalesce(fashion_news_frequency, 'All'), count(*)
FROM customer_profiles WHERE club_member_status IS NOT NULL AND fashion_news_frequency IS NOT NULL
GROUP BY CUBE (club_member_status, fashion_news_frequency)
HAVING GROUPING(club_member_status) = 1 OR GROUPING(fashion_news_frequency) = 1
"""


def crosstab_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.crosstab_margins(tables.customer_profiles(spark, data_dir), STATUS, FREQUENCY)


EXPECTED_FREQUENCIES_SQL = """
WITH p AS (
  SELECT CASE WHEN club_member_status = 'None' THEN 'NONE' ELSE club_member_status END AS club_member_status,
    CASE WHEN fashion_news_frequency = 'None' THEN 'NONE' ELSE fashion_news_frequency END AS fashion_news_frequency
  FROM customer_profiles WHERE club_member_status IS NOT NULL AND fashion_news_frequency IS NOT NULL),
g AS (SELECT * FROM (SELECT DISTINCT club_member_status FROM p) CROSS JOIN (SELECT DISTINCT fashion_news_frequency FROM p)),
c AS (SELECT club_member_status, fashion_news_frequency, count(*) AS n FROM p GROUP BY ALL),
r AS (SELECT club_member_status, count(*) AS rt FROM p GROUP BY ALL),
k AS (SELECT fashion_news_frequency, count(*) AS ct FROM p GROUP BY ALL)
SELECT g.club_member_status, g.fashion_news_frequency, coalesce(c.n, 0) AS observed,
  r.rt * k.ct / (SELECT count(*) FROM p) AS expected
FROM g LEFT JOIN c USING (club_member_status, fashion_news_frequency)
JOIN r USING (club_member_status) JOIN k USING (fashion_news_frequency)
"""


def expected_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = cleaning.replace_whole_value(tables.customer_profiles(spark, data_dir), "None", "NONE")
    return profiling.expected_frequencies(profiles, STATUS, FREQUENCY)


# --- purchases by catalogue group --------------------------------------------------------------

CATEGORY_SALES_SQL = """
WITH c AS (SELECT article_id, count(*) AS n FROM purchases GROUP BY article_id)
SELECT a.product_group_name, count(*) AS articles_sold, sum(c.n) AS purchases,
  100.0 * sum(c.n) / (SELECT count(*) FROM purchases) AS share
FROM c JOIN article_catalogue a USING (article_id) GROUP BY a.product_group_name
"""


def category_sales(purchases: DataFrame, catalogue: DataFrame, group: str = "product_group_name") -> DataFrame:
    """Per catalogue group: distinct articles sold, purchase rows and share of all rows.

    Counting per article first means the join sees one row per sold article
    instead of one per purchase.
    """
    counts = ranking.item_counts(purchases, "article_id", "_n")
    total = counts.agg(F.sum("_n").alias("_total"))
    per_group = (
        counts.join(catalogue.select("article_id", group), "article_id")
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("articles_sold"), F.sum("_n").alias("purchases"))
    )
    return (
        per_group.crossJoin(ranking.bounded(total))
        .withColumn("share", 100.0 * F.col("purchases") / F.col("_total"))
        .drop("_total")
    )


def category_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_sales(tables.purchases(spark, data_dir), tables.article_catalogue(spark, data_dir))


GROUP_AGGREGATE_SQL = """
SELECT a.product_group_name, p.sales_channel_id, count(*) AS n,
  avg(CASE WHEN isnan(p.price) THEN NULL ELSE p.price END) AS mean_price,
  max(CASE WHEN isnan(p.price) THEN NULL ELSE p.price END) AS max_price,
  sum(CASE WHEN isnan(p.price) THEN NULL ELSE p.price END) AS sum_price
FROM purchases p JOIN article_catalogue a USING (article_id)
GROUP BY a.product_group_name, p.sales_channel_id
"""


def group_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases = tables.purchases(spark, data_dir)
    catalogue = tables.article_catalogue(spark, data_dir).select("article_id", "product_group_name")
    return (
        purchases.join(catalogue, "article_id")
        .groupBy("product_group_name", "sales_channel_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("price").alias("mean_price"),
            F.max("price").alias("max_price"),
            F.sum("price").alias("sum_price"),
        )
    )


CUSTOMER_HISTORY_SQL = """
WITH top AS (SELECT customer_id FROM purchases GROUP BY customer_id ORDER BY count(*) DESC, customer_id LIMIT 1)
SELECT customer_id, article_id, count(*) AS n, sum(CASE WHEN isnan(price) THEN NULL ELSE price END) AS total_price
FROM purchases WHERE customer_id = (SELECT customer_id FROM top) GROUP BY customer_id, article_id
"""


def heaviest_buyer_history(purchases: DataFrame) -> DataFrame:
    """Per-article rows and total price of the customer with the most rows (ties by id)."""
    top = (
        ranking.item_counts(purchases, "customer_id", "_n")
        .orderBy(F.desc("_n"), F.asc("customer_id"))
        .limit(1)
        .select("customer_id")
    )
    return (
        purchases.join(ranking.bounded(top), "customer_id", "left_semi")
        .groupBy("customer_id", "article_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("total_price"))
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return heaviest_buyer_history(tables.purchases(spark, data_dir))


PREVIEW_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY t_dat, customer_id, article_id, price ASC NULLS LAST, sales_channel_id) AS INTEGER) AS rank,
  t_dat, customer_id, article_id, price, sales_channel_id
FROM (SELECT t_dat, customer_id, article_id, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, sales_channel_id
      FROM purchases ORDER BY t_dat, customer_id, article_id, price ASC NULLS LAST, sales_channel_id LIMIT 5)
"""


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` purchase rows in a stated total order."""
    from pyspark.sql import Window

    order = [F.asc("t_dat"), F.asc("customer_id"), F.asc("article_id"), F.asc_nulls_last("price"),
             F.asc("sales_channel_id")]
    first = tables.purchases(spark, data_dir).orderBy(*order).limit(n)
    return first.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


QUALITY_REPORT_SQL = """
SELECT count(*) AS n_rows,
  count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS n_null_price,
  count(*) FILTER (WHERE c.customer_id IS NULL) AS n_unknown_customer,
  count(*) FILTER (WHERE a.article_id IS NULL) AS n_unknown_article,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT t_dat, customer_id, article_id,
       CASE WHEN isnan(price) THEN NULL ELSE price END, sales_channel_id FROM purchases)) AS n_repeated,
  count(DISTINCT p.customer_id) AS n_customers, count(DISTINCT p.article_id) AS n_articles,
  min(t_dat) AS first_day, max(t_dat) AS last_day
FROM purchases p
LEFT JOIN (SELECT DISTINCT customer_id FROM customer_profiles) c ON p.customer_id = c.customer_id
LEFT JOIN (SELECT DISTINCT article_id FROM article_catalogue) a ON p.article_id = a.article_id
"""


def quality_report(purchases: DataFrame, profiles: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row of validation counts over the raw purchase rows.

    Ids are looked up once each, with their number of rows, not once per row.
    """

    def id_counts(known: DataFrame, key: str, name: str) -> DataFrame:
        listed = known.select(key).distinct().withColumn("_known", F.lit(True))
        unknown_rows = F.sum(F.when(F.col("_known").isNull(), F.col("_n")).otherwise(0))
        return ranking.item_counts(purchases, key, "_n").join(listed, key, "left").agg(
            F.coalesce(unknown_rows, F.lit(0)).alias(f"n_unknown_{name}"), F.count(F.lit(1)).alias(f"n_{name}s")
        )

    main = purchases.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("price").isNull(), True)).alias("n_null_price"),
        F.min("t_dat").alias("first_day"),
        F.max("t_dat").alias("last_day"),
    )
    distinct_rows = purchases.distinct().agg(F.count(F.lit(1)).alias("_distinct_rows"))
    customers = id_counts(profiles, "customer_id", "customer")
    articles = id_counts(catalogue, "article_id", "article")
    return (
        main.crossJoin(distinct_rows).crossJoin(customers).crossJoin(articles)
        .select(
            "n_rows", "n_null_price", "n_unknown_customer", "n_unknown_article",
            (F.col("n_rows") - F.col("_distinct_rows")).alias("n_repeated"),
            "n_customers", "n_articles", "first_day", "last_day",
        )
    )


def purchases_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_report(
        tables.purchases(spark, data_dir),
        tables.customer_profiles(spark, data_dir),
        tables.article_catalogue(spark, data_dir),
    )


REPEAT_PURCHASE_SQL = """
WITH w AS (
  SELECT customer_id, article_id FROM purchases
  WHERE t_dat BETWEEN DATE '2020-01-01' AND DATE '2020-10-01'),
pairs AS (SELECT customer_id, article_id, count(*) AS n FROM w GROUP BY customer_id, article_id)
SELECT article_id, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
  count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_rate
FROM pairs GROUP BY article_id
"""


def repeat_purchases(purchases: DataFrame) -> DataFrame:
    """Per article: buyers, buyers with two or more purchase rows of it, and their share.

    Purchase rows are counted per (customer, article) first, a partial
    aggregation, so a best-selling article reaches its final task as one
    count per buyer rather than as every purchase row.
    """
    pairs = ratings.purchase_counts(purchases.select("customer_id", "article_id"), count_col="_n")
    return pairs.groupBy("article_id").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("_n") >= 2, True)).alias("repeat_buyers"),
    ).withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often window buyers of each article buy it again within the window.

    It is the signal behind keeping past purchases eligible in the
    factorisation lists: articles with a high repeat rate are worth
    recommending to the customers who already bought them.
    """
    return repeat_purchases(ratings.purchase_window(tables.purchases(spark, data_dir)))


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT customer_id, t_dat, article_id FROM purchases),
t AS (SELECT count(*) AS total FROM (SELECT DISTINCT customer_id, t_dat FROM b)),
s AS (SELECT article_id, count(*) AS own FROM b GROUP BY article_id),
p AS (SELECT x.article_id, y.article_id AS other_article_id, count(*) AS n_baskets
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.t_dat = y.t_dat AND x.article_id <> y.article_id
      GROUP BY x.article_id, y.article_id)
SELECT p.article_id, other_article_id, n_baskets, n_baskets / total AS support, n_baskets / s.own AS confidence,
  n_baskets / s.own / (o.own / total) AS lift
FROM p JOIN s USING (article_id) JOIN s o ON o.article_id = other_article_id CROSS JOIN t
"""


def bought_together_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which articles go into the same basket, to suggest additions to an article being bought."""
    return baskets.association_rules(tables.purchases(spark, data_dir))


MONTHLY_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', t_dat) AS DATE) AS month FROM purchases),
c AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY customer_id),
n AS (SELECT cohort_month, count(*) AS n_customers FROM c GROUP BY cohort_month),
g AS (SELECT cohort_month, n_customers,
        CAST(unnest(range(0, date_diff('month', cohort_month, (SELECT max(month) FROM m)) + 1)) AS INTEGER) AS months_since FROM n),
a AS (SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, count(*) AS n_active
      FROM m JOIN c USING (customer_id) GROUP BY ALL)
SELECT cohort_month, months_since, n_customers, coalesce(n_active, 0) AS n_active,
  coalesce(n_active, 0) / n_customers AS retention
FROM g LEFT JOIN a USING (cohort_month, months_since)
"""


def monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """What share of the customers who first bought in a month buys again in each later month."""
    return cohorts.monthly_retention(tables.purchases(spark, data_dir))
