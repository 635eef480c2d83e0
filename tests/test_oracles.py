"""Each query with a SQL statement of its result matches DuckDB over the same tables."""

import importlib

import pytest
from compare import assert_same, duck_query

CASES = [
    ("basketry.plans.best_sellers", "rating_best_seller_recommend", "BEST_RATED_LISTS_SQL"),
    ("basketry.plans.preparation", "load_purchases_typed", "TYPED_PURCHASES_SQL"),
    ("basketry.plans.preparation", "purchase_window_extract_job", "WINDOW_EXTRACT_SQL"),
    ("basketry.plans.preparation", "purchase_counts", "PURCHASE_COUNTS_SQL"),
    ("basketry.plans.preparation", "top_items", "TOP_ITEMS_SQL"),
    ("basketry.plans.preparation", "keep_article_columns", "KEEP_ARTICLE_COLUMNS_SQL"),
    ("basketry.plans.preparation", "filter_not_in_status", "NOT_ACTIVE_SQL"),
    ("basketry.plans.preparation", "replace_none_label", "REPLACE_NONE_SQL"),
    ("basketry.plans.preparation", "recode_member_status", "RECODE_STATUS_SQL"),
    ("basketry.plans.preparation", "fill_unknown_categories", "FILL_UNKNOWN_SQL"),
    ("basketry.plans.preparation", "drop_incomplete_rows", "DROP_INCOMPLETE_SQL"),
    ("basketry.plans.preparation", "first_price_per_article", "FIRST_PRICE_SQL"),
    ("basketry.plans.preparation", "lump_categories", "LUMP_COLOURS_SQL"),
    ("basketry.plans.preparation", "join_enrich", "JOIN_ENRICH_SQL"),
    ("basketry.plans.preparation", "catalogue_coverage_audit", "COVERAGE_AUDIT_SQL"),
    ("basketry.plans.preparation", "drop_least_popular_articles", "DROP_LEAST_POPULAR_SQL"),
    ("basketry.plans.preparation", "csv_sink_roundtrip", "CSV_ROUNDTRIP_SQL"),
    ("basketry.plans.preparation", "submission_sink", "SUBMISSION_SINK_SQL"),
    ("basketry.plans.profiles", "univariate_frequency_summary", "FREQUENCY_SUMMARY_SQL"),
    ("basketry.plans.profiles", "purchases_per_day", "PURCHASES_PER_DAY_SQL"),
    ("basketry.plans.profiles", "frequency_extremes", "FREQUENCY_EXTREMES_SQL"),
    ("basketry.plans.profiles", "price_profile_job", "PRICE_PROFILE_SQL"),
    ("basketry.plans.profiles", "box_summary", "BOX_SUMMARY_SQL"),
    ("basketry.plans.profiles", "category_distributions", "CATEGORY_DISTRIBUTIONS_SQL"),
    ("basketry.plans.profiles", "category_number_density_job", "CATEGORY_DENSITY_SQL"),
    ("basketry.plans.profiles", "customer_value_scores", "CUSTOMER_VALUE_SQL"),
    ("basketry.plans.profiles", "bought_together_rules", "BOUGHT_TOGETHER_SQL"),
    ("basketry.plans.profiles", "monthly_cohort_retention", "MONTHLY_RETENTION_SQL"),
    ("basketry.plans.profiles", "customer_analysis_job", "CUSTOMER_ANALYSIS_SQL"),
    ("basketry.plans.profiles", "distinct_values", "DISTINCT_VALUES_SQL"),
    ("basketry.plans.profiles", "count_and_distinct", "COUNT_AND_DISTINCT_SQL"),
    ("basketry.plans.profiles", "column_cardinality", "COLUMN_CARDINALITY_SQL"),
    ("basketry.plans.profiles", "crosstab_counts", "CROSSTAB_SQL"),
    ("basketry.plans.profiles", "crosstab_margins", "CROSSTAB_MARGINS_SQL"),
    ("basketry.plans.profiles", "expected_frequencies", "EXPECTED_FREQUENCIES_SQL"),
    ("basketry.plans.profiles", "category_sales_summary", "CATEGORY_SALES_SQL"),
    ("basketry.plans.profiles", "group_aggregate", "GROUP_AGGREGATE_SQL"),
    ("basketry.plans.profiles", "customer_history", "CUSTOMER_HISTORY_SQL"),
    ("basketry.plans.profiles", "preview_rows", "PREVIEW_ROWS_SQL"),
    ("basketry.plans.profiles", "purchases_quality_report", "QUALITY_REPORT_SQL"),
    ("basketry.plans.profiles", "repeat_purchase_rate", "REPEAT_PURCHASE_SQL"),
    ("basketry.plans.features", "rating_by_max", "RATING_BY_MAX_SQL"),
    ("basketry.plans.features", "rating_min_max", "RATING_MIN_MAX_SQL"),
    ("basketry.plans.features", "constant_baseline_rmse", "CONSTANT_BASELINE_SQL"),
    ("basketry.plans.features", "best_seller_map_at_12", "BEST_SELLER_MAP_SQL"),
    ("basketry.plans.features", "unpivot_ratings", "UNPIVOT_RATINGS_SQL"),
    ("basketry.plans.features", "encode_ids", "ENCODE_IDS_SQL"),
    ("basketry.plans.features", "codebook_roundtrip", "CODEBOOK_SQL"),
    ("basketry.plans.features", "ordinal_binary_encode", "ORDINAL_BINARY_SQL"),
    ("basketry.plans.features", "age_quantile_buckets", "AGE_BUCKETS_SQL"),
    ("basketry.plans.features", "customer_segments", "CUSTOMER_SEGMENTS_SQL"),
    ("basketry.plans.features", "segment_profiles", "SEGMENT_PROFILES_SQL"),
    ("basketry.plans.features", "segment_customer_lists", "SEGMENT_CUSTOMER_LISTS_SQL"),
    ("basketry.plans.features", "segment_ratings", "SEGMENT_RATINGS_SQL"),
    ("basketry.plans.features", "article_trait_affinity", "ARTICLE_TRAIT_AFFINITY_SQL"),
    ("basketry.plans.features", "segment_training_set", "SEGMENT_TRAINING_SET_SQL"),
    ("basketry.plans.features", "category_feature_training_set", "CATEGORY_FEATURE_SQL"),
    ("basketry.plans.preparation", "clean_dataset_job", "CLEAN_PURCHASES_SQL"),
    ("basketry.plans.features", "customer_training_set", "CUSTOMER_TRAINING_SET_SQL"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,func,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, data_root, folder, module, func, sql):
    mod = importlib.import_module(module)
    data_dir = f"{data_root}/{folder}"
    assert_same(getattr(mod, func)(spark, data_dir), duck_query(data_dir, getattr(mod, sql)))
