"""Model-free recommendation lists.

``rating_best_seller_recommend`` answers "which 12 articles should each
customer see?" without a model: each window buyer gets their own best-rated
articles, everybody else the window's best sellers.  It is the skeleton the
factorisation and tree jobs fill with model scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import ranking, ratings
from basketry.sources import tables

BEST_RATED_LISTS_SQL = """
WITH w AS (
  SELECT customer_id, article_id FROM purchases
  WHERE t_dat BETWEEN DATE '2020-01-01' AND DATE '2020-10-01'),
pairs AS (SELECT customer_id, article_id, count(*) AS n FROM w GROUP BY customer_id, article_id),
rated AS (SELECT *, n / avg(n) OVER (PARTITION BY customer_id) AS rating FROM pairs),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY rating DESC, article_id) AS rk
  FROM rated),
lists AS (
  SELECT customer_id, string_agg(article_id, ' ' ORDER BY rk) AS prediction
  FROM ranked WHERE rk <= 12 GROUP BY customer_id),
best AS (
  SELECT string_agg(article_id, ' ' ORDER BY n DESC, article_id) AS prediction
  FROM (SELECT article_id, count(*) AS n FROM w GROUP BY article_id
        ORDER BY n DESC, article_id LIMIT 12)),
everyone AS (SELECT customer_id FROM w UNION SELECT customer_id FROM customer_profiles)
SELECT e.customer_id, coalesce(l.prediction, b.prediction) AS prediction
FROM everyone e LEFT JOIN lists l USING (customer_id) CROSS JOIN best b
"""


def best_rated_lists(window: DataFrame, profiles: DataFrame, k: int = ranking.TOP_K) -> DataFrame:
    """Each window buyer's ``k`` best-rated articles; best sellers for everyone else."""
    rated = ratings.rating_by_mean(ratings.purchase_counts(window))
    top = ranking.top_k_per_group(rated, ["customer_id"], [F.desc("rating"), F.asc("article_id")], k)
    lists = ranking.collect_ranked(top, ["customer_id"], "article_id")
    customers = ranking.all_customers(window, profiles)
    return ranking.fill_with_fallback(customers, lists, ranking.best_seller_list(window, k))


def rating_best_seller_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-free lists over the 2020-01-01..2020-10-01 purchase window."""
    window = ratings.purchase_window(tables.purchases(spark, data_dir)).select("customer_id", "article_id")
    return best_rated_lists(window, tables.customer_profiles(spark, data_dir))
