"""Finding and removing benchmark text in training documents.

The benchmark's windows of consecutive words form a hash set that is broadcast
to the tasks; each task names the word windows of its documents, looks them up
and verifies every hit word by word.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm import tables
from basketry.llm.text_bytes import phrase_names, row_blocks, text_buffer, words

WINDOW = 10
#: Benchmark text that one broadcast set is built from; a larger benchmark takes several passes.
SET_BYTES = 32 << 20
BLOCK = 4 << 20
FILTER_BITS = 22

HITS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("hits", T.ArrayType(T.StructType([
        T.StructField("word", T.LongType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
    ]))),
])


class WindowSet:
    """Benchmark windows by length and name, with their words and items."""

    def __init__(self, items: list[tuple[str | None, str]]):
        self.windows: dict[int, dict[int, dict[bytes, set[str]]]] = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
        for item, text in items:
            data = text.encode()
            starts, ends, names = words(np.array([0, len(data)]), np.frombuffer(data, np.uint8))
            length = min(WINDOW, len(starts))
            if not length:
                continue
            spoken = [data[a:b].lower() for a, b in zip(starts, ends, strict=True)]
            for at, name in enumerate(phrase_names(names, length).tolist()):
                self.windows[length][name][b" ".join(spoken[at : at + length])].add(item)
        self.windows = {length: {k: dict(v) for k, v in found.items()} for length, found in self.windows.items()}
        self.filters = {length: self._filter(found) for length, found in self.windows.items()}

    @staticmethod
    def _filter(found: dict[int, dict]) -> np.ndarray:
        maybe = np.zeros(1 << FILTER_BITS, bool)
        maybe[np.array(list(found), np.uint64) >> np.uint64(64 - FILTER_BITS)] = True
        return maybe

    def hits(self, text: memoryview, starts: np.ndarray, ends: np.ndarray, names: np.ndarray, row: np.ndarray):
        """(row, first word, length, items) of every verified window of some rows' words."""
        for length, found in self.windows.items():
            named = phrase_names(names, length)
            maybe = np.flatnonzero(self.filters[length][named >> np.uint64(64 - FILTER_BITS)])
            maybe = maybe[row[maybe] == row[maybe + length - 1]]
            for at, name in zip(maybe.tolist(), named[maybe].tolist(), strict=True):
                if name in found:
                    spoken = b" ".join(text[a:b].tobytes().lower() for a, b in zip(starts[at : at + length], ends[at : at + length]))
                    if spoken in found[name]:
                        yield int(row[at]), at, length, found[name][spoken]


def _window_sets(benchmark: DataFrame) -> Iterator[WindowSet]:
    """The benchmark in parts of bounded size; usually one."""
    benchmark = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").filter("text IS NOT NULL")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / SET_BYTES))
    for part in range(parts):
        rows = benchmark.filter(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        yield WindowSet([(r["item"], r["text"]) for r in rows.collect()])


def _with_hits(docs: DataFrame, windows: WindowSet) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(windows)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = text_buffer(batch.column("text"))
            out = []
            for first, last in row_blocks(offsets, BLOCK):
                base = offsets[first]
                part = data[base : offsets[last]]
                starts, ends, names = words(offsets[first : last + 1] - base, part)
                row = np.searchsorted(offsets[first + 1 : last + 1] - base, starts, "right")
                begin = np.searchsorted(row, np.arange(last - first + 1))
                rows = [{"n_words": int(n), "items": set(), "hits": set()} for n in np.diff(begin)]
                for at, word, length, items in shared.value.hits(memoryview(part), starts, ends, names, row):
                    rows[at]["items"] |= items
                    rows[at]["hits"].update(range(word, word + length))
                for at, found in enumerate(rows):
                    base_byte = offsets[first + at] - base
                    found["items"] = sorted(x for x in found["items"] if x is not None)
                    found["hits"] = [
                        {"word": w - int(begin[at]), "start": int(starts[w] - base_byte), "end": int(ends[w] - base_byte)}
                        for w in sorted(found["hits"])
                    ]
                out += rows
            found = pa.array(out, pa.struct([
                ("n_words", pa.int64()), ("items", pa.list_(pa.string())),
                ("hits", pa.list_(pa.struct([("word", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]))),
            ]))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "found"])

    return docs.mapInArrow(scan, T.StructType([*docs.schema.fields, T.StructField("found", HITS)]))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc, text, found) for every document: which of its words lie in benchmark windows.

    ``doc`` holds the document's columns but its text.  ``found`` has n_words, items
    (the ids of items with a window in the text, sorted as strings) and hits (each
    hit word's number and first and last byte).  A window is WINDOW consecutive
    words; an item with fewer is one window.  Null texts have no words, items
    without an id count as hits but are not listed, repeated items change nothing.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    docs = docs.select(F.struct(*rest).alias("doc"), "text")
    found = None
    for windows in _window_sets(benchmark):
        now = _with_hits(docs if found is None else found.withColumnRenamed("found", "before"), windows)
        if found is not None:
            both = F.struct(
                F.col("found.n_words").alias("n_words"),
                F.array_sort(F.array_union("found.items", "before.items")).alias("items"),
                F.array_sort(F.array_union("found.hits", "before.hits")).alias("hits"),
            )
            now = now.select("doc", "text", both.alias("found"))
        found = now
    return found


def remove_benchmark_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without a single benchmark window, their columns unchanged."""
    clean = benchmark_hits(docs, benchmark).filter(F.size("found.hits") == 0)
    return clean.select(*["text" if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def remove_benchmark_spans(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All documents, with the hit words and what stands between them cut out of the text."""

    @F.udf("string", useArrow=True)
    def cut(text: str | None, hits: list) -> str | None:
        if text is None or not hits:
            return text
        data, out, at = text.encode(), [], 0
        for before, hit in zip([None, *hits[:-1]], hits, strict=True):
            if before is None or hit["word"] != before["word"] + 1:
                out.append(data[at : hit["start"]])
            at = hit["end"]
        return b"".join([*out, data[at:]]).decode()

    found = benchmark_hits(docs, benchmark).select("doc", cut("text", "found.hits").alias("text"))
    return found.select(*["text" if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document come from which benchmark items."""
    docs = tables.read(spark, folder, "documents").select("doc_id", "text")
    found = benchmark_hits(docs, tables.read(spark, folder, "benchmark"))
    n_hit = F.size("found.hits").cast("long")
    return found.select(
        "doc.doc_id", "found.n_words", n_hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
