"""The part of a purchase matrix in which every row and column is well filled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators import encoding
from basketry.sources.files import checkpointed


def dense_core(counts: DataFrame, partners: int = 5, user: str = "customer_id", item: str = "article_id") -> DataFrame:
    """The largest set of pairs in which each user and each item has ``partners`` or more of the other.

    ``counts`` has one row per pair.  Dropping a user can leave an item with too few
    users and the other way round, so both are dropped in turn until nothing changes.
    Each pass starts from a reliable checkpoint and aggregates before it shuffles.
    The passes run on short codes; only the pairs of the core get their ids back.
    """
    counts = checkpointed(counts)
    books = {key: encoding.dense_codebook(counts, key) for key in (user, item)}
    core = counts
    for key, book in books.items():
        core = encoding.encode(core, book, key, f"{key}_code").drop(key)
    core = checkpointed(core)
    size, before = core.count(), None
    while size != before:
        for key in (f"{user}_code", f"{item}_code"):
            filled = core.groupBy(key).agg(F.count(F.lit(1)).alias("_partners")).where(F.col("_partners") >= partners)
            core = core.join(filled.select(key), key, "left_semi")
        core = checkpointed(core)
        size, before = core.count(), size
    for key, book in books.items():
        core = encoding.decode(core, book, key, f"{key}_code")
    return core.select(*counts.columns)
