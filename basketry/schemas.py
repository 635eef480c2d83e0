"""Declared schemas of the four retail tables.

Ids are text so that leading zeros survive; dates are real dates; flags and
codes are 32-bit integers.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

PURCHASES = StructType(
    [
        StructField("t_dat", DateType()),
        StructField("customer_id", StringType()),
        StructField("article_id", StringType()),
        StructField("price", DoubleType()),
        StructField("sales_channel_id", IntegerType()),
    ]
)

CUSTOMER_PROFILES = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("FN", IntegerType()),
        StructField("Active", IntegerType()),
        StructField("club_member_status", StringType()),
        StructField("fashion_news_frequency", StringType()),
        StructField("age", IntegerType()),
        StructField("postal_code", StringType()),
    ]
)

ARTICLE_CATALOGUE = StructType(
    [
        StructField("article_id", StringType()),
        StructField("product_code", LongType()),
        StructField("prod_name", StringType()),
        StructField("product_type_no", IntegerType()),
        StructField("product_type_name", StringType()),
        StructField("product_group_name", StringType()),
        StructField("graphical_appearance_name", StringType()),
        StructField("colour_group_code", IntegerType()),
        StructField("colour_group_name", StringType()),
        StructField("perceived_colour_value_name", StringType()),
        StructField("perceived_colour_master_name", StringType()),
        StructField("department_no", IntegerType()),
        StructField("department_name", StringType()),
        StructField("index_code", StringType()),
        StructField("index_name", StringType()),
        StructField("index_group_no", IntegerType()),
        StructField("index_group_name", StringType()),
        StructField("section_name", StringType()),
        StructField("garment_group_name", StringType()),
        StructField("detail_desc", StringType()),
    ]
)

SCORING_TARGETS = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("prediction", StringType()),
    ]
)

TABLES = {
    "purchases": PURCHASES,
    "customer_profiles": CUSTOMER_PROFILES,
    "article_catalogue": ARTICLE_CATALOGUE,
    "scoring_targets": SCORING_TARGETS,
}

# The ten catalogue columns the exploration and model work keeps.
KEPT_ARTICLE_COLUMNS = [
    "article_id",
    "prod_name",
    "product_type_name",
    "product_group_name",
    "colour_group_name",
    "department_name",
    "index_name",
    "index_group_name",
    "section_name",
    "garment_group_name",
]
