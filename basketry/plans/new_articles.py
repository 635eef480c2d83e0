"""Articles nobody has bought yet, ranked for each demographic segment by what they are.

The model learns how segments rate sold articles from the articles' categories
alone, each taken as a set of labels and not as a number.  New articles with the
same labels get the same score, so each combination of labels is scored once per
segment and the scores are joined back to the articles.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import boosting, ranking, ratings, relational, segments
from basketry.sources import files, tables

LABELS = ["product_type_name", "product_group_name", "colour_group_name", "department_name", "index_name",
          "index_group_name", "section_name", "garment_group_name"]
TRAITS = ["FN", "Active", "mean_age"]
TRAIN_SHARE = 0.67


@dataclass
class NewArticleResult:
    """What the job leaves behind."""

    lists: DataFrame
    holdout: DataFrame


def label_encoder(catalogue: DataFrame) -> PipelineModel:
    """Features from segment traits and category labels; the catalogue names all labels.

    The number of labels is bounded by the catalogue's categories.  A missing
    label counts as one of its own.
    """
    indexed = [f"_{c}" for c in LABELS]
    encoder = Pipeline(stages=[
        StringIndexer(inputCols=LABELS, outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
        VectorAssembler(inputCols=[*TRAITS, *indexed], outputCol="vec"),
    ])
    return encoder.fit(catalogue.select(*LABELS, *[F.lit(0.0).alias(c) for c in TRAITS]))


def fit_on_labels(rows: DataFrame, encoder: PipelineModel, settings: boosting.TreeSettings):
    """Boosted trees over ``TRAITS`` and ``LABELS`` for ``rating``."""
    most_labels = max(len(labels) for labels in encoder.stages[0].labelsArray)
    trees = GBTRegressor(
        featuresCol="vec", labelCol="rating", predictionCol="score", maxIter=settings.rounds, maxDepth=settings.depth,
        stepSize=settings.step, maxBins=max(settings.max_bins, most_labels + 1), lossType="squared", seed=settings.seed)
    return trees.fit(encoder.transform(rows.select(*TRAITS, *LABELS, "rating")))


def holdout_report(rows: DataFrame, encoder: PipelineModel, settings: boosting.TreeSettings) -> DataFrame:
    """``n_train, n_test, rmse, baseline_rmse`` on a seeded third of the articles, held out with all their rows.

    The baseline predicts the mean rating of the other articles.
    """
    split = ratings.split_by_hash(rows, ["article_id"], TRAIN_SHARE, settings.seed)
    train, test = (split.where(F.col("part") == part) for part in ("train", "test"))
    scored = fit_on_labels(train, encoder, settings).transform(encoder.transform(test))
    mean = train.agg(F.count(F.lit(1)).alias("n_train"), F.avg("rating").alias("_mean"))
    error = lambda guess: F.sqrt(F.avg(F.pow(F.col(guess) - F.col("rating"), 2)))
    return scored.crossJoin(ranking.bounded(mean)).groupBy("n_train").agg(
        F.count(F.lit(1)).alias("n_test"), error("score").alias("rmse"), error("_mean").alias("baseline_rmse"))


def new_article_job(purchases: DataFrame, profiles: DataFrame, catalogue: DataFrame, work_dir: str,
                    settings: boosting.TreeSettings = boosting.TreeSettings(), k: int = ranking.TOP_K) -> NewArticleResult:
    """The ``k`` best unsold articles of every segment: ``segment, rank, article_id, score``."""
    members = files.save_table(segments.assign_segments(profiles), os.path.join(work_dir, "segments"))
    traits = segments.segment_profiles(members).select("segment", *TRAITS)
    rated = segments.segment_ratings(purchases, members).select("segment", "article_id", "rating")
    rows = files.save_table(
        rated.join(ranking.bounded(traits), "segment").join(catalogue.select("article_id", *LABELS), "article_id"),
        os.path.join(work_dir, "training_rows"))
    encoder = label_encoder(catalogue)
    holdout = files.save_table(holdout_report(rows, encoder, settings), os.path.join(work_dir, "holdout"))

    unsold = relational.without_match(catalogue.select("article_id", *LABELS), purchases, "article_id")
    unsold = unsold.withColumn("kind", F.struct(*LABELS))
    kinds = unsold.select("kind").distinct().select("kind", "kind.*")
    grid = encoder.transform(boosting.product(kinds, traits))
    scores = fit_on_labels(rows, encoder, settings).transform(grid).select("segment", "kind", "score")
    found = unsold.select("article_id", "kind").join(scores, "kind")
    top = ranking.top_k_per_group(found, ["segment"], [F.desc("score"), F.asc("article_id")], k)
    lists = files.save_table(top.select("segment", "rank", "article_id", "score"), os.path.join(work_dir, "lists"))
    return NewArticleResult(lists, holdout)


def new_article_recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each segment's 12 most promising articles among those never sold."""
    return new_article_job(
        tables.purchases(spark, data_dir), tables.customer_profiles(spark, data_dir), tables.article_catalogue(spark, data_dir),
        files.job_dir(spark, "new_articles", data_dir)).lists
