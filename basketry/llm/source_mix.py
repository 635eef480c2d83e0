"""Mixing sources to target sizes by balanced sampling with the cube method.

Every document of a source should appear target / size times on average.  The
whole part of that is certain; the fraction is an inclusion probability.  The
cube method (Deville and Tillé, 2004) moves these probabilities inside the null
space of the balancing constraints, here the number of documents and of words,
until each is 0 or 1.  Blocks of a source are worked on side by side; the two or
three probabilities a block cannot settle move on to the next level, and only the
last level has a small landing problem.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm import tables

WEIGHTS = (3, 1, 2)
#: Share of all words that the mix has, and the most copies of a document in it.
SHARE, MOST = 1.5, 2
#: Documents whose probabilities one task moves together.
BLOCK = 4096
NEAR = 1e-9
#: Copies of a row that are written out at once.
RUN = 10_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """(source, source_size, n_docs, target) with targets in proportion to the weights.

    `sizes` has source, size and n, the number of equal documents; n_docs counts different ones.

    Sources in code-point order, null last, take the weights in turn.  No target
    exceeds MOST times its source's size; what is cut off is shared out again.
    With caps c and weights w, the level l for which the sum of min(c, l w) is the
    mix's size is the largest of the levels at which some sources of lowest c / w
    are full, so running sums over one row per source give it without a loop.
    """
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.count("*").alias("n_docs"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    totals = totals.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(MOST))
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everywhere = Window.partitionBy()
    full = F.coalesce(F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    totals = totals.withColumn("level", (F.sum("source_size").over(everywhere) * share - full) / open_weight)
    target = F.least("most", F.max("level").over(everywhere) * F.col("weight"))
    return totals.withColumn("target", target).select("source", "source_size", "n_docs", "target")


def flight(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move probabilities to 0 or 1, keeping their sum and the expected size; at most two stay open."""
    chance, size = chance.astype(float).tolist(), size.astype(float).tolist()
    active: list[int] = []
    for unit in range(len(chance)):
        if NEAR < chance[unit] < 1 - NEAR:
            active.append(unit)
        if len(active) == 3:
            a, b, c = (size[k] for k in active)
            step = (c - b, a - c, b - a) if a != b or b != c else (1.0, -1.0, 0.0)
            _move(chance, active, step, rng)
            active = [k for k in active if 0 < chance[k] < 1]
    return np.array(chance)


def _move(chance: list[float], units: list[int], step: tuple[float, ...], rng: np.random.Generator) -> None:
    """Go along `step` or against it until a probability is 0 or 1, without changing any on average."""
    room = lambda sign: min(((1 - chance[k]) if sign * s > 0 else chance[k]) / abs(s) for k, s in zip(units, step) if s)
    ahead, back = room(1), room(-1)
    far = ahead if rng.random() * (ahead + back) < back else -back
    for k, s in zip(units, step, strict=True):
        moved = chance[k] + far * s
        chance[k] = 0.0 if moved < NEAR else 1.0 if moved > 1 - NEAR else moved


def landing(chance: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Settle the last open probabilities, the number of documents kept as long as possible."""
    chance = chance.tolist()
    while len(still := [k for k, p in enumerate(chance) if NEAR < p < 1 - NEAR]) > 1:
        _move(chance, still[:2], (1.0, -1.0), rng)
    for k in still:
        chance[k] = float(rng.random() < chance[k])
    return np.round(chance)


def balanced_copies(sizes: DataFrame, targets: DataFrame, seed: int = 1) -> DataFrame:
    """`sizes` (doc_id, row, source, size, n) with source_size, target and copies, 0 to MOST times n.

    A row stands for n equal documents.  The same rows and seed give the same copies
    however the rows are spread.
    """
    rate = F.col("n") * F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = sizes.join(F.broadcast(targets) if targets.count() < 10_000 else targets, sizes["source"].eqNullSafe(targets["source"]))
    rows = rows.select(sizes["*"], "source_size", "target", "n_docs", F.floor(rate).alias("sure"), (rate - F.floor(rate)).alias("chance"))
    largest = targets.agg(F.max("n_docs")).first()[0] or 0
    schema, done, level = rows.schema, [], 0
    while True:
        blocks = math.ceil(largest / BLOCK)
        last = blocks <= 1

        def settle(group: pd.DataFrame, level: int = level, last: bool = last) -> pd.DataFrame:
            group = group.sort_values(["row", "size"], kind="stable", ignore_index=True)
            rng = np.random.default_rng([seed, level, int(group["row"].iloc[0]) % 2**63])
            moved = flight(group["chance"].to_numpy(), group["size"].to_numpy(), rng)
            group["chance"] = landing(moved, rng) if last else moved
            return group

        # a block is a share of one source; few sources need as many blocks as the largest
        share = F.ceil(F.col("n_docs") / F.lit(BLOCK * (BLOCK // 4) ** level))
        block = F.pmod(F.xxhash64("row", F.lit(seed + level)), F.greatest(share, F.lit(1)))
        moved = rows.withColumn("block", block).groupBy("source", "block").applyInPandas(
            lambda group: settle(group.drop(columns="block")), schema
        )
        moved = tables.save(moved, "mix-level")
        settled = (F.col("chance") <= NEAR) | (F.col("chance") >= 1 - NEAR)
        done.append(moved.filter(settled))
        if last:
            break
        rows, largest, level = moved.filter(~settled), largest / (BLOCK // 4), level + 1
    whole = done[0]
    for more in done[1:]:
        whole = whole.union(more)
    copies = F.col("sure") + F.round("chance").cast("long")
    return whole.select("doc_id", "row", "source", "size", "n", "source_size", "target", copies.alias("copies"))


def _repeated(df: DataFrame, times: str) -> DataFrame:
    """Each row as often as `times` says, with its number from 0 in `copy`; also for very many."""
    last = F.col(times) - 1
    runs = df.filter(F.col(times) > 0).withColumn("run", F.explode(F.sequence(F.lit(0), F.floor(last / RUN))))
    return runs.withColumn("copy", F.explode(F.sequence(F.col("run") * RUN, F.least(last, F.col("run") * RUN + RUN - 1)))).drop("run")


def _drawn(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, seed: int = 1) -> DataFrame:
    """:func:`balanced_copies` of the documents, equal ones together."""
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = docs.select("doc_id", _key().alias("row"), "source", size.alias("size"))
    sizes = tables.save(sizes.groupBy(*sizes.columns).agg(F.count("*").alias("n")), "sizes")
    return balanced_copies(sizes, tables.save(source_targets(sizes, weights, share), "targets"), seed)


def _key() -> Column:
    return F.xxhash64("doc_id", "text", "source")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, seed: int = 1) -> DataFrame:
    """How often each document appears in a mix whose sources reach their targets.

    Reads ``doc_id``, ``text`` and ``source``; a document's size is its number of
    words, 0 for null.  A null source is a source of its own, the last one.
    Sources without words have target 0.  Repeated rows are drawn together and then
    share their copies evenly.  Returns one row per input row: doc_id, row (a key of
    id, text and source), source, size, source_size, target and copies (0, 1 or 2).
    An empty table gives an empty result.
    """
    each = _repeated(_drawn(docs, weights, share, seed), "n")
    copies = F.floor(F.col("copies") / F.col("n")) + F.when(F.col("copy") < F.col("copies") % F.col("n"), 1).otherwise(0)
    return each.withColumn("copies", copies).drop("n", "copy")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the documents' own columns, each row as often as it was drawn.

    Of rows equal in id, text and source, one stands for all.  Null texts have size 0
    and are drawn like others; an empty table gives an empty mix.
    """
    drawn = _drawn(docs, **options).select("row", F.col("copies").alias("times"))
    keyed = docs.select(F.struct("*").alias("doc"), _key().alias("row")).dropDuplicates(["row"])
    return _repeated(keyed.join(drawn, "row"), "times").select("doc.*")


def source_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each document, with its source's size and target."""
    mixed = mix_sources(tables.read(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
