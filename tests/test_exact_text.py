"""Text survives a CSV file as it is, and the rating matrix keeps one shape for any catalogue."""

from basketry.plans import features
from basketry.sources import files


def test_csv_keeps_null_empty_and_padded_text(spark, tmp_path):
    schema = "id string, price double, label string"
    rows = [(" c1 ", 1.5, ""), ("", None, None), ("a,b", 2.0, 'say "x"'), ("007", 0.0, " "), (None, 3.0, "null")]
    back = files.csv_roundtrip(spark.createDataFrame(rows, schema), str(tmp_path / "rows"), schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_matrix_of_a_wide_catalogue_and_back(spark):
    articles = spark.range(6000).selectExpr("'c' || id % 7 AS customer_id", "'a' || id AS article_id", "id / 8.0D AS rating")
    repeated = articles.union(articles.selectExpr("customer_id", "article_id", "rating + 2"))
    matrix = features.pivot_matrix(repeated)
    assert matrix.columns == ["customer_id", "ratings"] and matrix.count() == 7
    assert matrix.where("customer_id = 'c1'").selectExpr("ratings['a8']", "ratings['a9']").first() == (2.0, None)
    expected = articles.selectExpr("customer_id", "article_id", "rating + 1 AS rating")
    assert sorted(features.unpivot_matrix(matrix).collect()) == sorted(expected.collect())
