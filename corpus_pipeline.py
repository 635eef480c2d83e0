"""From raw documents to a training mix: filter, deduplicate, decontaminate, mix.

Each stage takes the session, the documents its predecessor kept and the folder
of the corpus tables.  ``run`` writes every stage's result to the shared folder
and starts the next one from there, so a lost executor costs no more than the
stage it works on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import decontamination, quality_rules, repeated_spans, simhash_groups, source_mix, tables


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base rules and lie near the bulk of their language and source."""
    kept = quality_rules.judge_quality(docs).filter("kept").select("row").distinct()
    return _rows_of(docs, kept)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each SimHash group: the one with the smallest id, or any if none has an id."""
    groups = simhash_groups.near_duplicate_groups(docs, shingle=3, radius=3)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    kept = _keyed(docs).join(groups.groupBy("component").agg(first).select("first.row"), "row", "left_semi")
    # rows equal in id and text share a key; their other columns settle which of them stays
    others = F.struct(F.lit(0), *(F.col("doc").getField(c) for c in docs.columns if c not in ("doc_id", "text")))
    return kept.groupBy("row").agg(F.min_by("doc", others.cast("string")).alias("doc")).select("doc.*")


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents without the long strings that they share; n_chars follows the text."""
    return repeated_spans.cut_documents(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no window of a benchmark item."""
    return decontamination.remove_benchmark_documents(docs, tables.read(spark, folder, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: each document as often as its source's target asks for."""
    return source_mix.mixed_documents(docs)


STAGES = [
    ("quality rules", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated spans", cut_repeated_spans),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_to_targets),
]


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.struct("*").alias("doc"), tables.row_key().alias("row"))


def _rows_of(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents, all columns unchanged, whose key is among `keys`."""
    return _keyed(docs).join(keys, "row", "left_semi").select("doc.*")


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the corpus's documents."""
    docs = tables.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = tables.save(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
