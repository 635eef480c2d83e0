"""Ratings, codebooks, segments and model training sets built from the tables.

These are the feature-engineering stages shared by the recommendation jobs;
each is also available on its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import encoding, ranking, ratings, segments
from basketry.operators.ranking import bounded
from basketry.sources import files, tables

# --- ratings -------------------------------------------------------------------------

RATING_BY_MAX_SQL = """
SELECT customer_id, article_id, n / max(n) OVER (PARTITION BY customer_id) AS rating
FROM (SELECT customer_id, article_id, count(*) AS n FROM purchases GROUP BY customer_id, article_id)
"""


def rating_by_max(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = ratings.purchase_counts(tables.purchases(spark, data_dir))
    return ratings.rating_by_max(counts).select("customer_id", "article_id", "rating")


RATING_MIN_MAX_SQL = """
WITH c AS (SELECT customer_id, article_id, count(*) AS n FROM purchases GROUP BY customer_id, article_id),
b AS (SELECT article_id, min(n) AS lo, max(n) AS hi FROM c GROUP BY article_id)
SELECT customer_id, article_id, (n - lo) / (hi - lo) AS rating FROM c JOIN b USING (article_id) WHERE hi > lo
"""


def rating_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = ratings.purchase_counts(tables.purchases(spark, data_dir))
    return ratings.rating_min_max(counts).select("customer_id", "article_id", "rating")


def window_ratings(purchases: DataFrame) -> DataFrame:
    """Window pair counts rated by the customer's mean pair count."""
    return ratings.rating_by_mean(ratings.purchase_counts(ratings.purchase_window(purchases)))


CONSTANT_BASELINE_SQL = """
WITH c AS (
  SELECT customer_id, article_id, count(*) AS n FROM purchases
  WHERE t_dat BETWEEN DATE '2020-01-01' AND DATE '2020-10-01' GROUP BY customer_id, article_id),
r AS (SELECT n / avg(n) OVER (PARTITION BY customer_id) AS rating FROM c)
SELECT count(*) AS n, avg(rating) AS mean_rating, stddev_pop(rating) AS rmse FROM r
"""


def constant_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of predicting every window rating by their mean (the bar a model must beat)."""
    rated = window_ratings(tables.purchases(spark, data_dir))
    return rated.agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"), F.stddev_pop("rating").alias("rmse")
    )


def train_test_split(spark: SparkSession, data_dir: str, train_fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """All-history pair ratings (count over the customer's mean) labelled train or test by a seeded hash."""
    rated = ratings.rating_by_mean(ratings.purchase_counts(tables.purchases(spark, data_dir)))
    split = ratings.split_by_hash(rated, ["customer_id", "article_id"], train_fraction, seed)
    return split.select("customer_id", "article_id", "rating", "part")


BEST_SELLER_MAP_SQL = """
WITH hist AS (
  SELECT article_id, count(*) AS n FROM purchases WHERE t_dat < DATE '2020-09-16'
  GROUP BY article_id ORDER BY n DESC, article_id LIMIT 12),
l AS (SELECT article_id, row_number() OVER (ORDER BY n DESC, article_id) AS k FROM hist),
a AS (SELECT DISTINCT customer_id, article_id FROM purchases
      WHERE t_dat BETWEEN DATE '2020-09-16' AND DATE '2020-09-22'),
sz AS (SELECT customer_id, count(*) AS na FROM a GROUP BY customer_id),
hits AS (SELECT a.customer_id, l.k, row_number() OVER (PARTITION BY a.customer_id ORDER BY l.k) AS i
         FROM a JOIN l USING (article_id)),
ap AS (SELECT sz.customer_id, coalesce(sum(hits.i / hits.k), 0) / least(12, sz.na) AS ap
       FROM sz LEFT JOIN hits USING (customer_id) GROUP BY sz.customer_id, sz.na)
SELECT count(*) AS n_customers, avg(ap) AS map_at_12 FROM ap
"""


def map_at_k(lists: DataFrame, actual: DataFrame, k: int = 12) -> DataFrame:
    """Mean average precision at ``k`` of ranked ``lists`` against ``actual`` purchases.

    ``lists``: ``customer_id, rank, article_id`` (or without ``customer_id``
    for one list shared by everyone); ``actual``: distinct
    ``customer_id, article_id``.  One row: ``n_customers, map_at_12``.
    """
    ap = ranking.average_precision(lists, actual, k)
    return ap.agg(F.count(F.lit(1)).alias("n_customers"), F.avg("ap").alias("map_at_12"))


HOLDOUT_START, HOLDOUT_END = "2020-09-16", "2020-09-22"


def before_holdout(purchases: DataFrame) -> DataFrame:
    """Purchase rows dated before the held-out week."""
    return purchases.where(F.col("t_dat") < F.lit(HOLDOUT_START).cast("date"))


def holdout_week(purchases: DataFrame) -> DataFrame:
    """Distinct ``customer_id, article_id`` pairs bought in the held-out week."""
    return (ratings.purchase_window(purchases, HOLDOUT_START, HOLDOUT_END)
            .select("customer_id", "article_id").distinct())


def served_map_at_12(lists: DataFrame, best: DataFrame, actual: DataFrame, name: str) -> DataFrame:
    """Two rows ``model, n_customers, map_at_12`` over every customer of ``actual``.

    * ``name``: customers with a list in ``lists`` are scored with it,
      everybody else with ``best``, as the recommendation jobs serve them;
    * ``best_sellers``: everybody scored with ``best``.

    The lists are read several times, so they are written down first.
    """
    lists = files.checkpointed(lists)
    listed = lists.select("customer_id").distinct()
    covered = actual.join(listed, "customer_id", "left_semi")
    uncovered = actual.join(listed, "customer_id", "left_anti")
    served = ranking.average_precision(lists, covered).unionByName(ranking.average_precision(best, uncovered))
    baseline = ranking.average_precision(best, actual)

    def summary(ap: DataFrame, label: str) -> DataFrame:
        return ap.agg(F.lit(label).alias("model"), F.count(F.lit(1)).alias("n_customers"),
                      F.avg("ap").alias("map_at_12"))

    return summary(served, name).unionByName(summary(baseline, "best_sellers"))


def best_seller_map_at_12(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAP@12 of the pre-holdout best-seller list against the last week's purchases."""
    purchases = tables.purchases(spark, data_dir)
    history = before_holdout(purchases)
    holdout = ratings.purchase_window(purchases, HOLDOUT_START, HOLDOUT_END)
    best = ranking.top_items(history, 12).select("rank", "article_id")
    return map_at_k(best, holdout.select("customer_id", "article_id").distinct())


# --- pivot ------------------------------------------------------------------------------


def pivot_matrix(rated: DataFrame) -> DataFrame:
    """Customer × article matrix of mean ratings: ``customer_id, ratings``.

    Each customer's row is a map from article to rating, so the matrix has the
    same shape for any catalogue; an absent article looks up as null.
    """
    cells = rated.groupBy("customer_id", "article_id").agg(F.avg("rating").alias("rating"))
    row = F.map_from_entries(F.collect_list(F.struct("article_id", "rating")))
    return cells.groupBy("customer_id").agg(row.alias("ratings"))


def unpivot_matrix(matrix: DataFrame) -> DataFrame:
    """Turn a matrix from ``pivot_matrix`` back into ``customer_id, article_id, rating`` without empty cells."""
    long = matrix.select("customer_id", F.explode("ratings").alias("article_id", "rating"))
    return long.where(F.col("rating").isNotNull())


def _purchase_rating_by_max(spark: SparkSession, data_dir: str) -> DataFrame:
    rated = ratings.rating_by_max(ratings.purchase_counts(tables.purchases(spark, data_dir)))
    return rated.select("customer_id", "article_id", "rating")


def pivot_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer × article matrix of max-normalised purchase ratings."""
    return pivot_matrix(_purchase_rating_by_max(spark, data_dir))


UNPIVOT_RATINGS_SQL = RATING_BY_MAX_SQL


def unpivot_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the rating matrix and turn it back into non-empty triples."""
    return unpivot_matrix(pivot_matrix(_purchase_rating_by_max(spark, data_dir)))


# --- codebooks --------------------------------------------------------------------------

ENCODE_IDS_SQL = """
WITH c AS (SELECT customer_id, article_id, count(*) AS count FROM purchases GROUP BY customer_id, article_id)
SELECT customer_id, article_id,
  CAST(dense_rank() OVER (ORDER BY customer_id) - 1 AS INTEGER) AS customer_code,
  CAST(dense_rank() OVER (ORDER BY article_id) - 1 AS INTEGER) AS article_code, count
FROM c
"""


def encoded_counts(counts: DataFrame, customers: DataFrame, articles: DataFrame) -> DataFrame:
    """Pair counts with both ids replaced by their codebook codes (ids kept alongside)."""
    return encoding.encode(encoding.encode(counts, customers, "customer_id", "customer_code"),
                           articles, "article_id", "article_code")


def encode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases = tables.purchases(spark, data_dir)
    counts = ratings.purchase_counts(purchases)
    customers = encoding.dense_codebook(purchases, "customer_id")
    articles = encoding.dense_codebook(purchases, "article_id")
    return encoded_counts(counts, customers, articles).select(
        "customer_id", "article_id", "customer_code", "article_code", "count"
    )


CODEBOOK_SQL = """
SELECT 'customer_id' AS column_name, customer_id AS id,
  CAST(row_number() OVER (ORDER BY customer_id) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT customer_id FROM purchases)
UNION ALL
SELECT 'article_id', article_id, CAST(row_number() OVER (ORDER BY article_id) - 1 AS INTEGER)
FROM (SELECT DISTINCT article_id FROM purchases)
"""


def save_codebooks(purchases: DataFrame, folder: str, columns=("customer_id", "article_id")) -> dict[str, DataFrame]:
    """Build a dense codebook per id column, save each under its own path and reload it."""
    out = {}
    for column in columns:
        book = encoding.dense_codebook(purchases, column)
        out[column] = files.save_table(book, os.path.join(folder, f"{column}_codebook"))
    return out


def codebook_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = files.job_dir(spark, "codebooks", data_dir)
    books = save_codebooks(tables.purchases(spark, data_dir), folder)
    parts = [
        book.select(F.lit(column).alias("column_name"), F.col(column).alias("id"), "code")
        for column, book in books.items()
    ]
    return parts[0].unionByName(parts[1])


BINARY_CODES_CTE = """
bc0 AS (SELECT article_id, CAST(row_number() OVER (ORDER BY article_id) AS INTEGER) AS code
        FROM (SELECT DISTINCT article_id FROM purchases)),
bw AS (SELECT length(bin(max(code))) AS width FROM bc0),
bc AS (SELECT article_id, code, lpad(bin(code), CAST(width AS INTEGER), '0') AS code_text,
         list_transform(string_split(lpad(bin(code), CAST(width AS INTEGER), '0'), ''), lambda d: CAST(d AS INTEGER)) AS bits
       FROM bc0, bw)
"""

ORDINAL_BINARY_SQL = "WITH " + BINARY_CODES_CTE + " SELECT article_id, code, code_text, bits FROM bc"


def ordinal_binary_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoding.binary_codebook(tables.purchases(spark, data_dir), "article_id")


# --- segments -----------------------------------------------------------------------------

SEGMENTS_CTE = """
e AS (SELECT list_distinct([quantile_cont(age, 0.25), quantile_cont(age, 0.5), quantile_cont(age, 0.75)]) AS edges
      FROM customer_profiles WHERE age IS NOT NULL),
b AS (SELECT c.*, CASE WHEN c.age IS NULL THEN NULL
        ELSE CAST(len(list_filter(e.edges, lambda x: x < c.age)) AS INTEGER) END AS bucket
      FROM customer_profiles c, e),
k AS (SELECT bucket, FN, Active, CAST(row_number() OVER (ORDER BY bucket, FN, Active) - 1 AS INTEGER) AS segment
      FROM (SELECT DISTINCT bucket, FN, Active FROM b
            WHERE bucket IS NOT NULL AND FN IS NOT NULL AND Active IS NOT NULL)),
s AS (SELECT b.*, k.segment FROM b LEFT JOIN k USING (bucket, FN, Active))
"""

AGE_BUCKETS_SQL = "WITH " + SEGMENTS_CTE + " SELECT customer_id, age, bucket FROM b"


def age_quantile_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = tables.customer_profiles(spark, data_dir)
    return encoding.quantile_buckets(profiles, "age", segments.N_AGE_BUCKETS).select("customer_id", "age", "bucket")


def _segmented(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.assign_segments(tables.customer_profiles(spark, data_dir))


def _saved_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segmented profiles for plans that use them several times."""
    return files.checkpointed(_segmented(spark, data_dir))


CUSTOMER_SEGMENTS_SQL = "WITH " + SEGMENTS_CTE + " SELECT customer_id, segment FROM s"


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _segmented(spark, data_dir).select("customer_id", "segment")


SEGMENT_PROFILES_SQL = "WITH " + SEGMENTS_CTE + """
SELECT segment, bucket, FN, Active, count(*) AS n_customers, avg(age) AS mean_age
FROM s WHERE segment IS NOT NULL GROUP BY segment, bucket, FN, Active
"""


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_profiles(_segmented(spark, data_dir))


SEGMENT_CUSTOMER_LISTS_SQL = "WITH " + SEGMENTS_CTE + """
SELECT segment, count(*) AS n_customers, list_sort(list(customer_id)) AS customers
FROM s WHERE segment IS NOT NULL GROUP BY segment
"""


def segment_customer_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_customer_lists(_segmented(spark, data_dir))


FIRST_PRICE_CTE = """
fp AS (SELECT article_id, price FROM (
  SELECT article_id, price, row_number() OVER (PARTITION BY article_id ORDER BY t_dat, price ASC NULLS LAST) AS rk
  FROM (SELECT article_id, t_dat, CASE WHEN isnan(price) THEN NULL ELSE price END AS price FROM purchases))
  WHERE rk = 1)
"""

SEGMENT_RATINGS_CTE = SEGMENTS_CTE + "," + FIRST_PRICE_CTE + """,
m AS (SELECT customer_id, segment FROM s WHERE segment IS NOT NULL),
sc AS (SELECT m.segment, p.article_id, count(*) AS n FROM purchases p JOIN m USING (customer_id)
       GROUP BY m.segment, p.article_id),
g AS (SELECT * FROM (SELECT DISTINCT segment FROM sc) CROSS JOIN (SELECT DISTINCT article_id FROM purchases)),
pk AS (SELECT segment, max(n) AS peak FROM sc GROUP BY segment),
ma AS (SELECT segment, avg(age) AS mean_age FROM s WHERE segment IS NOT NULL GROUP BY segment),
sr AS (SELECT g.segment, g.article_id, coalesce(sc.n, 0) AS count, coalesce(sc.n, 0) / pk.peak AS rating,
         ma.mean_age, fp.price
       FROM g LEFT JOIN sc USING (segment, article_id) JOIN pk USING (segment) JOIN ma USING (segment)
       LEFT JOIN fp USING (article_id))
"""

SEGMENT_RATINGS_SQL = "WITH " + SEGMENT_RATINGS_CTE + " SELECT * FROM sr"


def segment_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_ratings(tables.purchases(spark, data_dir), _saved_segments(spark, data_dir))


SEGMENT_TRAINING_SET_SQL = "WITH " + SEGMENT_RATINGS_CTE + "," + BINARY_CODES_CTE + """
SELECT sr.segment, sr.article_id,
  list_concat([CAST(k.FN AS DOUBLE), CAST(k.Active AS DOUBLE), sr.mean_age, sr.price],
              list_transform(bc.bits, lambda x: CAST(x AS DOUBLE))) AS features,
  sr.rating AS label
FROM sr JOIN k USING (segment) JOIN bc USING (article_id)
"""


def segment_training_rows(rated: DataFrame, segment_keys: DataFrame, codes: DataFrame) -> DataFrame:
    """``segment, article_id, features, label`` with features [FN, Active, mean_age, price, bits...]."""
    keys = segment_keys.select("segment", "FN", "Active")
    return (
        rated.join(bounded(keys), "segment")
        .join(codes.select("article_id", "bits"), "article_id")
        .select(
            "segment", "article_id",
            encoding.feature_array(["FN", "Active", "mean_age", "price"], "bits").alias("features"),
            F.col("rating").alias("label"),
        )
    )


def segment_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases = tables.purchases(spark, data_dir)
    segmented = _saved_segments(spark, data_dir)
    rated = segments.segment_ratings(purchases, segmented)
    return segment_training_rows(rated, segments.segment_profiles(segmented),
                                 encoding.binary_codebook(purchases, "article_id"))


FEATURE_CATEGORIES = ["index_group_name", "article_id"]


def _codes_sql(column: str, table: str) -> str:
    """Each different value of a column with its number from 1 on, as fixed-width binary digits."""
    return f"""
SELECT v, list_transform(string_split(lpad(bin(c), CAST(length(bin(max(c) OVER ())) AS INTEGER), '0'), ''), lambda x: CAST(x AS DOUBLE)) AS bits
FROM (SELECT v, row_number() OVER (ORDER BY v) AS c FROM (SELECT DISTINCT {column} AS v FROM {table} WHERE {column} IS NOT NULL))"""


CATEGORY_FEATURE_SQL = "WITH " + SEGMENT_RATINGS_CTE + f""",
gc AS ({_codes_sql("index_group_name", "article_catalogue")}),
ac AS ({_codes_sql("article_id", "purchases")})
SELECT sr.segment, sr.article_id,
  [CAST(k.FN AS DOUBLE), CAST(k.Active AS DOUBLE), sr.mean_age, sr.price]
    || coalesce(gc.bits, (SELECT list_transform(any_value(bits), lambda x: 0.0::DOUBLE) FROM gc), []) || ac.bits AS features,
  sr.rating AS label
FROM sr JOIN k USING (segment) LEFT JOIN article_catalogue c USING (article_id)
LEFT JOIN gc ON gc.v = c.index_group_name JOIN ac ON ac.v = sr.article_id
"""


def category_training_rows(purchases: DataFrame, segmented: DataFrame, catalogue: DataFrame,
                           categories: list[str] = FEATURE_CATEGORIES) -> DataFrame:
    """Segment ratings with any listed article categories as features.

    ``segment, article_id, features, label``; the features are [FN, Active,
    mean_age, price] and then, for each category in its order, the binary digits
    of the article's code.  Codes of ``article_id`` cover all sold articles, those
    of other columns the catalogue.  An article without a value has only zeros
    there, so all rows have the same length.
    """
    rows = segments.segment_ratings(purchases, segmented)
    rows = rows.join(bounded(segments.segment_profiles(segmented).select("segment", "FN", "Active")), "segment")
    others = [c for c in categories if c != "article_id"]
    rows = rows.join(catalogue.select("article_id", *others), "article_id", "left")
    parts = []
    for number, column in enumerate(categories):
        codes = encoding.binary_codebook(purchases if column == "article_id" else catalogue, column)
        width = codes.agg(F.coalesce(F.max(F.size("bits")), F.lit(0)).alias(f"_width{number}"))
        rows = rows.join(codes.select(column, F.col("bits").alias(f"_bits{number}")), column, "left").crossJoin(bounded(width))
        parts.append(F.coalesce(F.col(f"_bits{number}"), F.array_repeat(F.lit(0), F.col(f"_width{number}"))))
    features = F.concat(encoding.feature_array(["FN", "Active", "mean_age", "price"]), F.concat(*parts).cast("array<double>"))
    return rows.select("segment", "article_id", features.alias("features"), F.col("rating").alias("label"))


def category_feature_training_set(spark: SparkSession, data_dir: str, categories: list[str] = FEATURE_CATEGORIES) -> DataFrame:
    """Training rows of the segment model with the listed article categories as features."""
    segmented = _saved_segments(spark, data_dir)
    return category_training_rows(tables.purchases(spark, data_dir), segmented, tables.article_catalogue(spark, data_dir), categories)


CUSTOMER_TRAINING_SET_SQL = "WITH " + BINARY_CODES_CTE + """,
c AS (SELECT customer_id, article_id, count(*) AS n FROM purchases GROUP BY customer_id, article_id),
r AS (SELECT *, n / max(n) OVER (PARTITION BY customer_id) AS label FROM c)
SELECT r.customer_id, r.article_id,
  list_concat([CAST(p.age AS DOUBLE), CAST(p.FN AS DOUBLE), CAST(p.Active AS DOUBLE)],
              list_transform(bc.bits, lambda x: CAST(x AS DOUBLE))) AS features,
  r.label
FROM r JOIN customer_profiles p USING (customer_id) JOIN bc USING (article_id)
WHERE p.age IS NOT NULL AND p.FN IS NOT NULL AND p.Active IS NOT NULL
"""

DEMOGRAPHICS = ["age", "FN", "Active"]


def complete_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles with age, FN and Active all known."""
    return profiles.where(F.col("age").isNotNull() & F.col("FN").isNotNull() & F.col("Active").isNotNull())


def customer_training_rows(purchases: DataFrame, profiles: DataFrame, codes: DataFrame) -> DataFrame:
    """Per-customer training rows: features [age, FN, Active, bits...], label = count over the customer's max."""
    rated = ratings.rating_by_max(ratings.purchase_counts(purchases))
    demo = complete_profiles(profiles).select("customer_id", *DEMOGRAPHICS)
    return (
        rated.join(demo, "customer_id")
        .join(codes.select("article_id", "bits"), "article_id")
        .select(
            "customer_id", "article_id",
            encoding.feature_array(DEMOGRAPHICS, "bits").alias("features"),
            F.col("rating").alias("label"),
        )
    )


def customer_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases = tables.purchases(spark, data_dir)
    return customer_training_rows(purchases, tables.customer_profiles(spark, data_dir),
                                  encoding.binary_codebook(purchases, "article_id"))


ARTICLE_TRAIT_AFFINITY_SQL = "WITH " + SEGMENTS_CTE + """,
p AS (SELECT p.customer_id, a.product_group_name, a.colour_group_name
      FROM purchases p JOIN article_catalogue a USING (article_id)),
l AS (SELECT customer_id, 'product_group_name' AS trait, product_group_name AS label FROM p
      UNION ALL SELECT customer_id, 'colour_group_name', colour_group_name FROM p),
o AS (SELECT trait, label, count(*) / sum(count(*)) OVER (PARTITION BY trait) AS overall_share
      FROM l GROUP BY trait, label),
g AS (SELECT s.segment, l.trait, l.label, count(*) AS rows
      FROM l JOIN s USING (customer_id) WHERE s.segment IS NOT NULL GROUP BY s.segment, l.trait, l.label),
gs AS (SELECT *, rows / sum(rows) OVER (PARTITION BY segment, trait) AS segment_share FROM g)
SELECT gs.segment, gs.trait, gs.label, gs.rows, gs.segment_share, o.overall_share,
  gs.segment_share / o.overall_share AS lift
FROM gs JOIN o USING (trait, label)
"""


def article_trait_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more (or less) each demographic segment buys each product group and colour.

    The lift table behind the blended segment scores: a lift above 1 means
    the segment buys the label more often than purchases overall do.
    """
    return segments.trait_affinity(tables.purchases(spark, data_dir), _segmented(spark, data_dir),
                                   tables.article_catalogue(spark, data_dir))


def segment_trait_lift_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which segments' product-group and colour mixes differ from all purchases beyond chance.

    A chi-square goodness-of-fit test per segment and trait at 95%
    confidence, so the lifts of ``article_trait_affinity`` can be read as
    signal or noise.
    """
    return segments.trait_mix_tests(tables.purchases(spark, data_dir), _segmented(spark, data_dir),
                                    tables.article_catalogue(spark, data_dir))
