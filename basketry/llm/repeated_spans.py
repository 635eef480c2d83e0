"""Removal of long byte strings that a corpus repeats, by distributed prefix doubling.

A suffix array would rank every position of the corpus.  Only strings of at
least ``LENGTH`` bytes matter here, so ranking stops at that length and most
positions never leave their task:

1. Inside a task, names of 1, 2, 4, ... 128 and at last ``LENGTH`` bytes are
   built for every position by pairing the names at growing offsets.
2. One position out of about 75 stands for its neighbours: the lowest name of a
   ``GRAM``-byte string among the strings inside a window.  Equal windows choose
   the same one, so a repeated window always meets its copy.  Spark sorts the
   pairs (name of the chosen string, name of all windows it stands for); pairs
   that occur once and share their first part with no other are done: unique.
   Pairs that occur twice or more are done too: every window in them repeats.
3. What is left shares the chosen string but not all around it: the ends of
   repeated passages.  Only there is every single position ranked.

Names are 64-bit fingerprints: two different strings share one with a
probability of about 2^-64 per pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm import tables
from basketry.llm.text_bytes import BYTE_NAMES, pair_names, text_buffer

LENGTH = 200
GRAM = 50
BLOCK = 1 << 16
#: Low bits of a sort key that hold the position inside a block.
PLACE = np.uint64((1 << 20) - 1)
#: Passage ends around one string that a single task compares; more are spread over all tasks.
TOGETHER = 10_000
#: Bytes of pieces that a task compares at once; their windows take about a hundred times as much memory.
AT_ONCE = 1 << 19

RUNS = "key long, gram long, name long, row long, first long, more int, repeats boolean, shared boolean"
PIECES = "gram long, row long, first long, piece binary"
SPANS = "row long, first long, more int"


def string_names(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the GRAM-byte and of the LENGTH-byte string at each position."""
    names, reach, gram = BYTE_NAMES[data], 1, None
    while 2 * reach <= LENGTH:
        names = pair_names(names[:-reach], names[reach:])
        reach *= 2
        if reach <= GRAM < 2 * reach:
            gram = pair_names(names[: len(names) - GRAM + reach], names[GRAM - reach :])
    return gram, pair_names(names[: len(names) - LENGTH + reach], names[LENGTH - reach :])


def _window_runs(offsets: np.ndarray, data: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with the same chosen string: first, last, its name, the name of all."""
    for start in range(0, len(data) - LENGTH + 1, BLOCK):
        gram, full = string_names(data[start : start + BLOCK + LENGTH - 1])
        key = (gram & ~PLACE) | np.arange(len(gram), dtype=np.uint64)
        reach, wide = 1, LENGTH - GRAM + 1
        while 2 * reach <= wide:
            key = np.minimum(key[:-reach], key[reach:])
            reach *= 2
        key = np.minimum(key[: len(key) - wide + reach], key[wide - reach :])
        chosen = (key & PLACE).astype(np.int64)
        rows = slice(np.searchsorted(offsets, start, "right") - 1, np.searchsorted(offsets, start + len(full)))
        low = np.maximum(offsets[:-1][rows] - start, 0)
        high = np.minimum(offsets[1:][rows] - LENGTH + 1 - start, len(full))
        whole = np.zeros(len(full) + 1, np.int64)  # 1 where a window ends inside its row
        np.add.at(whole, low[low < high], 1)
        np.add.at(whole, high[low < high], -1)
        whole = np.cumsum(whole[:-1])
        cuts = np.flatnonzero((chosen[1:] != chosen[:-1]) | (whole[1:] != whole[:-1])) + 1
        first, last = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(full)])) - 1
        first, last = first[whole[first] == 1], last[whole[first] == 1]
        name = pair_names(pair_names(full[first], full[last]), (last - first).astype(np.uint64))
        yield start + first, start + last, gram[chosen[first]], name


def _task_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Window runs of a batch, with what the batch alone already settles.

    Of runs that repeat inside the batch one stands for the rest (which are
    passed on under a key of their own), and of runs that share a gram but differ
    one stands for the gram.  So a copied text or a line that a third of the corpus
    holds sends one row per batch, not one per copy, to the task of its key.
    """
    for batch in batches:
        offsets, data = text_buffer(batch.column("text"))
        found = list(_window_runs(offsets, data))
        if not found:
            continue
        first, last, gram, name = (np.concatenate(x) for x in zip(*found, strict=True))
        at = np.searchsorted(offsets, first, "right") - 1
        rows = batch.column("row").to_numpy()
        _, one, group, times = np.unique(name, return_index=True, return_inverse=True, return_counts=True)
        repeats = times[group] > 1
        passed = np.ones(len(name), bool)
        passed[one] = False
        _, lead, kin, names = np.unique(gram[one], return_index=True, return_inverse=True, return_counts=True)
        shared = np.zeros(len(name), bool)
        shared[one] = names[kin] > 1
        key = gram.copy()
        key[shared] = name[shared]
        key[one[lead]] = gram[one[lead]]
        joins = passed[1:] & passed[:-1] & (first[1:] == last[:-1] + 1) & (at[1:] == at[:-1])
        head = np.flatnonzero(np.concatenate(([True], ~joins)))
        last = last[np.concatenate((head[1:] - 1, [len(last) - 1]))]
        first, at, passed = first[head], at[head], passed[head]
        place = pair_names(rows[at].view(np.uint64), first.astype(np.uint64))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.where(passed, place, key[head]).view(np.int64)),
                pa.array(np.where(passed, 0, gram[head]).view(np.int64)),
                pa.array(np.where(passed, 0, name[head]).view(np.int64)),
                pa.array(rows[at]),
                pa.array(first - offsets[at]),
                pa.array((last - first).astype(np.int32)),
                pa.array(repeats[head]),
                pa.array(shared[head] & ~passed),
            ],
            ["key", "gram", "name", "row", "first", "more", "repeats", "shared"],
        )


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes under every run that is still open."""
    for batch in batches:
        offsets, data = text_buffer(batch.column("text"))
        runs = batch.column("runs")
        at = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy())
        gram, first, more = (runs.flatten().field(k).to_numpy() for k in range(3))
        text = memoryview(data)
        begin = offsets[at] + first
        pieces = [text[a:b].tobytes() for a, b in zip(begin, begin + more + LENGTH, strict=True)]
        columns = [pa.array(gram), batch.column("row").take(pa.array(at)), pa.array(first), pa.array(pieces, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["gram", "row", "first", "piece"])


def _window_names(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, position and name of every window of the pieces."""
    offsets, data = text_buffer(batch.column("piece"))
    names = [string_names(data[a : min(a + BLOCK, len(data) - LENGTH + 1) + LENGTH - 1])[1] for a in range(0, len(data) - LENGTH + 1, BLOCK)]
    counts = np.diff(offsets) - LENGTH + 1
    piece = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    return (
        batch.column("row").to_numpy()[piece],
        batch.column("first").to_numpy()[piece] + within,
        np.concatenate(names)[offsets[piece] + within],
    )


def _join_windows(row: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
    """Neighbouring windows of a row as runs."""
    order = np.lexsort((first, row))
    row, first = row[order], first[order]
    head = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (first[1:] > first[:-1] + 1))))
    last = first[np.concatenate((head[1:] - 1, [len(first) - 1]))]
    columns = [pa.array(row[head]), pa.array(first[head]), pa.array((last - first[head]).astype(np.int32))]
    return pa.RecordBatch.from_arrays(columns, ["row", "first", "more"])


def _whole_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Pieces sorted by gram in portions of whole grams: about AT_ONCE bytes, or one larger gram."""
    held, size, last = [], 0, None
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            gram = part.column("gram").to_numpy()
            begun = int(np.searchsorted(gram, last, "right")) if size >= AT_ONCE else len(gram)
            held.append(part.slice(0, begun))
            size += held[-1].nbytes
            if begun < len(gram):
                yield held
                held = [part.slice(begun)]
                size = held[0].nbytes
            last = gram[-1]
    if held:
        yield held


def _compare_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that occur twice or more among the pieces of a partition, which holds whole grams in order."""
    for held in _whole_grams(batches):
        found = [_window_names(batch) for batch in held if batch.num_rows]
        row, first, name = (np.concatenate(x) for x in zip(*found, strict=True))
        _, group, times = np.unique(name, return_inverse=True, return_counts=True)
        again = times[group] > 1
        if again.any():
            yield _join_windows(row[again], first[again])


def _spread_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            row, first, name = _window_names(batch)
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(first), pa.array(name.view(np.int64))], ["row", "first", "name"])


def _repeated_windows(texts: DataFrame) -> DataFrame:
    """Runs of windows, as (row, first, more), whose bytes also start somewhere else."""
    runs = texts.mapInArrow(_task_runs, RUNS)
    kin = Window.partitionBy("key")
    ranked = kin.orderBy("gram", "name")
    same = lambda other: F.coalesce(other == F.col("name"), F.lit(False))
    settled = runs.select(
        "gram", "row", "first", "more",
        (F.col("repeats") | same(F.lag("name").over(ranked)) | same(F.lead("name").over(ranked))).alias("repeats"),
        (
            (F.col("gram") != 0)
            & ~same(F.lead("name").over(ranked))
            & (F.max("shared").over(kin) | (F.min("name").over(kin) != F.max("name").over(kin)))
        ).alias("open"),
    )
    settled = tables.save(settled.filter("repeats OR open"), "window-runs")
    still_open = settled.filter("open")
    crowded = still_open.groupBy("gram").count().filter(F.col("count") > TOGETHER).select("gram", F.lit(True).alias("crowded"))
    of_row = still_open.groupBy("row").agg(F.collect_list(F.struct("gram", "first", "more")).alias("runs"))
    pieces = texts.join(of_row, "row").select("row", "text", "runs").mapInArrow(_cut_pieces, PIECES)
    pieces = tables.save(pieces.join(crowded, "gram", "left"), "open-pieces")
    together = pieces.filter("crowded IS NULL").drop("crowded").repartition("gram").sortWithinPartitions("gram")
    together = together.mapInArrow(_compare_pieces, SPANS)
    windows = pieces.filter("crowded").drop("crowded").mapInArrow(_spread_windows, "row long, first long, name long")
    again = windows.groupBy("name").count().filter("count > 1").select("name")
    spread = windows.join(again, "name").select("row", "first", F.lit(0).alias("more"))
    return settled.filter("repeats").select("row", "first", "more").union(together).union(spread)


def _cut(text: bytes, first: np.ndarray, more: np.ndarray) -> tuple[bytes, int, int]:
    """What stays of a text, how many bytes go, and in how many maximal runs."""
    order = np.argsort(first, kind="stable")
    begin, end = first[order], np.maximum.accumulate((first + more)[order] + LENGTH)
    head = np.flatnonzero(np.concatenate(([True], begin[1:] > end[:-1])))
    begin, end = begin[head], end[np.concatenate((head[1:] - 1, [len(end) - 1]))]
    stays = zip(np.concatenate(([0], end)), np.concatenate((begin, [len(text)])), strict=True)
    return b"".join(text[a:b] for a, b in stays), int((end - begin).sum()), len(begin)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the runs of windows listed in ``spans`` out of each text."""
    for batch in batches:
        offsets, data = text_buffer(batch.column("text"))
        text, spans = memoryview(data), batch.column("spans")
        lengths = np.diff(offsets)
        ends = np.cumsum(np.nan_to_num(spans.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
        first, more = (spans.flatten().field(k).to_numpy() for k in range(2))
        out, begin = [], 0
        for k, end in enumerate(ends):
            whole = text[offsets[k] : offsets[k + 1]].tobytes()
            out.append(_cut(whole, first[begin:end], more[begin:end]) if end > begin else (whole, 0, 0))
            begin = end
        kept, removed, runs = zip(*out, strict=True) if out else ((), (), ())
        columns = [
            batch.column("doc"), pa.array(lengths), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
            pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string()), pa.array(kept, pa.binary(), mask=batch.column("text").is_null().to_numpy(zero_copy_only=False)),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """Cut every byte that lies in a LENGTH-byte string occurring again anywhere in `docs`.

    Matches stay inside one text; all copies go, the first included, judged on
    the texts as they come in.  Returns one row per input row: doc (its other
    columns), n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and
    kept (the bytes that stay).  A null text counts as empty and stays null, texts under LENGTH
    bytes stay whole, rows equal in ``doc_id`` and ``text`` are copies of each
    other, and an empty table gives an empty result.
    """
    texts = docs.select(tables.row_key().alias("row"), "text")
    spans = _repeated_windows(texts).groupBy("row").agg(F.collect_list(F.struct("first", "more")).alias("spans"))
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    whole = docs.select(rest.alias("doc"), tables.row_key().alias("row"), "text").join(spans, "row", "left").drop("row")
    counts = [T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")]
    texts = [T.StructField("kept_sha256", T.StringType()), T.StructField("kept", T.BinaryType())]
    return whole.mapInArrow(_remove, T.StructType([whole.schema["doc"], *counts, *texts]))


def cut_documents(docs: DataFrame) -> DataFrame:
    """The documents with repeated spans cut out of ``text`` and ``n_chars`` following it.

    A character that a cut splits goes as a whole.  Documents of which nothing is
    left, but something was, are dropped; other columns stay as they are.
    """

    @F.udf("string", useArrow=True)
    def whole_characters(kept: bytes | None) -> str | None:
        return None if kept is None else bytes(kept).decode(errors="ignore")

    found = remove_repeated_spans(docs).filter("n_removed = 0 OR n_removed < n_bytes")
    text = F.when(F.col("n_removed") > 0, whole_characters("kept")).otherwise(F.col("kept").cast("string"))
    found = found.select("doc", text.alias("text"))
    column = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long").alias("n_chars")}
    return found.select(*[column.get(c, F.col(f"doc.`{c}`")) for c in docs.columns])


def removed_spans_report(spark: SparkSession, folder: str) -> DataFrame:
    """What each document of the corpus loses to repeated spans, and a digest of what stays."""
    found = remove_repeated_spans(tables.read(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
