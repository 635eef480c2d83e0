"""Running purchase totals kept current from a stream of purchase files.

New purchase files land in a folder and are read with Structured Streaming.
Every measure kept here is additive (row counts, price sums), so each
micro-batch is aggregated on its keys where it is read (a partial, map-side
aggregation) and written as one delta partition ``batch_id=<n>`` of a Parquet
table.  The current totals are the per-key sum of the deltas.

Why this shape:

* **No row lost on restart.**  The stream's checkpoint folder records which
  files each batch consumed before the batch runs; a restarted query resumes
  from the first batch that was not committed.
* **No row counted twice.**  A batch that is replayed after a failure gets
  the same ``batch_id`` and the same files, and its delta partition is
  overwritten, not appended to.
* **Late rows are never dropped.**  There is no watermark and no window
  state: a row for an old day is one more delta for that day's key, however
  late it arrives.
* **No per-key state in the stream.**  A state store holding every
  customer-article pair would grow with the whole history; the deltas grow
  only with the input, and :func:`compact` folds them into a snapshot so
  reads stay cheap.

Readers only see batches whose partition holds a ``_SUCCESS`` marker, so a
half-written partition of a failed batch is never summed.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketry import schemas
from basketry.operators import ranking
from basketry.sources.tables import nan_to_null

BATCH_COL = "batch_id"


@dataclass(frozen=True)
class RunningTotals:
    """Additive totals of a stream: group keys and named per-batch measures.

    Each measure is built by a zero-argument callable (columns need an active
    session) and must be additive, since totals are merged by ``sum``.
    """

    keys: tuple[str, ...]
    measures: tuple[tuple[str, Callable[[], Column]], ...]

    def per_batch(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[make().alias(name) for name, make in self.measures])

    def merged(self, deltas: DataFrame) -> DataFrame:
        sums = []
        for name, _ in self.measures:
            field = deltas.schema[name].dataType
            sums.append(F.sum(name).cast(field).alias(name))
        return deltas.groupBy(*self.keys).agg(*sums)


# Rows per customer-article pair, repeats counted.
PAIR_COUNTS = RunningTotals(
    keys=("customer_id", "article_id"),
    measures=(("count", lambda: F.count(F.lit(1))),),
)

# Rows and revenue per day and sales channel; revenue stays null while every
# price of the key is null.
DAILY_CHANNEL_TOTALS = RunningTotals(
    keys=("t_dat", "sales_channel_id"),
    measures=(("n", lambda: F.count(F.lit(1))), ("revenue", lambda: F.sum("price"))),
)

# Rows per article, the input of the best-seller list.
ARTICLE_COUNTS = RunningTotals(
    keys=("article_id",),
    measures=(("count", lambda: F.count(F.lit(1))),),
)


def read_purchase_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                         fmt: str = "parquet") -> DataFrame:
    """Purchase files arriving in ``folder`` as a stream, with the declared schema.

    ``fmt`` is ``parquet`` or ``csv`` (header CSV, compressed or not).  A NaN
    price becomes null, as in the batch reads.
    """
    reader = spark.readStream.schema(schemas.PURCHASES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fmt == "csv":
        stream = reader.option("header", True).csv(folder)
    else:
        stream = reader.parquet(folder)
    return nan_to_null(stream)


def delta_path(table: str, batch_id: int) -> str:
    return os.path.join(table, f"{BATCH_COL}={int(batch_id)}")


def batch_writer(totals: RunningTotals, table: str) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function: aggregate the batch and overwrite its delta partition."""

    def write(batch: DataFrame, batch_id: int) -> None:
        totals.per_batch(batch).write.mode("overwrite").parquet(delta_path(table, batch_id))

    return write


def start(stream: DataFrame, writer: Callable[[DataFrame, int], None], checkpoint: str,
          available_now: bool = True, processing_time: str | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start the stream into ``writer`` with its progress kept in ``checkpoint``.

    ``available_now`` processes every file present at start, in as many
    batches as the source's per-trigger limit asks, then stops; otherwise the
    query runs on a ``processing_time`` trigger until stopped.
    """
    out = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    if name:
        out = out.queryName(name)
    if available_now:
        out = out.trigger(availableNow=True)
    elif processing_time:
        out = out.trigger(processingTime=processing_time)
    return out.start()


def run_to_end(stream: DataFrame, totals: RunningTotals, table: str, checkpoint: str) -> None:
    """Consume every file available now into ``table`` and wait for the query to finish."""
    query = start(stream, batch_writer(totals, table), checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _complete_subfolders(spark: SparkSession, folder: str, prefix: str) -> list[tuple[int, str]]:
    """``(n, path)`` of subfolders ``<prefix>=<n>`` of ``folder`` that hold ``_SUCCESS``."""
    hpath, fs = _hadoop_fs(spark, folder)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith(prefix + "="):
            continue
        sub = status.getPath().toString()
        marker, _ = _hadoop_fs(spark, sub + "/_SUCCESS")
        if fs.exists(marker):
            found.append((int(name.split("=", 1)[1]), sub))
    return sorted(found)


def _snapshot_root(table: str) -> str:
    return table.rstrip("/") + "_snapshots"


def current_totals(spark: SparkSession, totals: RunningTotals, table: str,
                   last: int | None = None) -> DataFrame:
    """The totals as they stand: latest snapshot plus the deltas written after it.

    With ``last`` set, only committed batches up to and including ``last``
    count, which gives a stable state while the stream keeps writing.
    """
    upper = float("inf") if last is None else last
    snaps = [s for s in _complete_subfolders(spark, _snapshot_root(table), "upto") if s[0] <= upper]
    upto, snap_path = snaps[-1] if snaps else (-1, None)
    deltas = [p for n, p in _complete_subfolders(spark, table, BATCH_COL) if upto < n <= upper]
    cols = list(totals.keys) + [name for name, _ in totals.measures]
    parts = []
    if snap_path is not None:
        parts.append(spark.read.parquet(snap_path).select(*cols))
    if deltas:
        parts.append(spark.read.option("basePath", table).parquet(*deltas).select(*cols))
    if not parts:
        raise FileNotFoundError(f"no committed batch in {table}")
    union = parts[0]
    for extra in parts[1:]:
        union = union.unionByName(extra)
    return totals.merged(union)


def compact(spark: SparkSession, totals: RunningTotals, table: str) -> str | None:
    """Fold every committed delta into a snapshot ``upto=<last batch>``; returns its path.

    Readers then sum the snapshot and only the deltas written after it.  The
    deltas themselves are kept; removing them is left to the table's owner.
    """
    committed = _complete_subfolders(spark, table, BATCH_COL)
    if not committed:
        return None
    last = committed[-1][0]
    path = os.path.join(_snapshot_root(table), f"upto={last}")
    snaps = _complete_subfolders(spark, _snapshot_root(table), "upto")
    if snaps and snaps[-1][0] >= last:
        return snaps[-1][1]
    # Reads the state as of ``last`` only, even if a batch commits meanwhile.
    state = current_totals(spark, totals, table, last)
    state.write.mode("overwrite").parquet(path)
    return path


def best_sellers(spark: SparkSession, table: str, k: int = ranking.TOP_K) -> DataFrame:
    """``rank, article_id, count`` of the ``k`` articles with most rows so far."""
    return ranking.rank_counts(current_totals(spark, ARTICLE_COUNTS, table), k, "article_id")
