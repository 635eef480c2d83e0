"""Ranked search: the documents that share the most telling terms with each query.

A document is a vector with one impact for each query term that it holds, and its
score is the inner product with the query's weights.  Tasks order their vectors by
length and cut them into buckets.  The product of lengths bounds every score of a
bucket, so a query is done at the first bucket that cannot reach its results any
more; before that, the largest impacts of a bucket tell which terms a document has
to hold.  Documents that are left are scored exactly, in integers.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm import tables
from basketry.llm.text_bytes import row_blocks, runs, text_buffer, words

MOST_RESULTS = 10
#: Query text whose terms are searched in one pass over the documents' vectors.
QUERY_BYTES = 8 << 20
BLOCK = 4 << 20
FILTER_BITS = 22
#: Documents in a bucket, and term entries that a task orders together.
BUCKET = 1024
ENTRIES = 1 << 20

COUNTS = "n long, terms array<int>, counts array<int>"


class QueryBlock:
    """Queries of a bounded total size: their numbers from `first` on, keys, terms and the sorted names of all terms."""

    def __init__(self, first: int, keys: pa.Array, texts: list[str]):
        self.first, self.keys = first, keys
        found = []
        for text in texts:
            data = text.encode()
            found.append(np.unique(words(np.array([0, len(data)]), np.frombuffer(data, np.uint8))[2], return_counts=True))
        self.names = np.unique(np.concatenate([names for names, _ in found]))
        #: Each query's terms, by their place among the names, and how often they stand in it.
        self.queries = [(np.searchsorted(self.names, names), counts) for names, counts in found]
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self.names >> np.uint64(64 - FILTER_BITS)] = True

    def places(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the names are query terms, and their places in the vocabulary."""
        near = np.flatnonzero(self.maybe[names >> np.uint64(64 - FILTER_BITS)])
        place = np.minimum(np.searchsorted(self.names, names[near]), len(self.names) - 1)
        known = self.names[place] == names[near]
        return near[known], place[known]


def _query_blocks(queries: DataFrame, key: str) -> Iterator[QueryBlock]:
    queries = queries.select(key, "text").filter("text IS NOT NULL").distinct()
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, first = max(1, math.ceil(size / QUERY_BYTES)), 0
    for part in range(parts):
        rows = queries.filter(F.pmod(F.xxhash64(key, "text"), F.lit(parts)) == part).toArrow()
        if len(rows):
            yield QueryBlock(first, rows[key].combine_chunks(), rows["text"].to_pylist())
            first += len(rows)


def term_counts(docs: DataFrame, block: QueryBlock) -> DataFrame:
    """(key, n, terms, counts) of every document (key, text) with a term: how many it has, and those that queries hold."""
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = text_buffer(batch.column("text"))
            for first, last in row_blocks(offsets, BLOCK):
                base, n_rows = offsets[first], last - first
                ends = offsets[first + 1 : last + 1] - base
                starts, _, names = words(offsets[first : last + 1] - base, data[base : offsets[last]])
                row = np.searchsorted(ends, starts, "right")
                near, place = shared.value.places(names)
                pairs, counts = np.unique(row[near] * len(shared.value.names) + place, return_counts=True)
                row_ends = np.searchsorted(pairs, np.arange(n_rows + 1) * len(shared.value.names)).astype(np.int32)
                columns = [
                    batch.column("key").slice(first, n_rows), pa.array(np.bincount(row, minlength=n_rows)),
                    pa.ListArray.from_arrays(row_ends, (pairs % len(shared.value.names)).astype(np.int32)),
                    pa.ListArray.from_arrays(row_ends, counts.astype(np.int32)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["key", "n", "terms", "counts"])

    return docs.mapInArrow(count, f"key {docs.schema['key'].dataType.simpleString()}, {COUNTS}").filter("n > 0")


def _document_frequencies(counted: DataFrame, n_terms: int) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(zero_copy_only=False), minlength=n_terms)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["term", "docs"])

    sums = counted.select("terms").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    frequencies = np.zeros(n_terms, np.int64)
    for row in sums.collect():  # one row per query term
        frequencies[row["term"]] = row["docs"]
    return frequencies


@dataclass
class Scorer:
    """What the scores of a search depend on besides the single document and query."""

    n_docs: int
    n_terms: int
    weights: np.ndarray

    @classmethod
    def of(cls, n_docs: int, n_terms: int, frequencies: np.ndarray) -> Scorer:
        weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in frequencies.tolist()]
        return cls(n_docs, n_terms, np.array(weights, np.int64))

    def impacts(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What each term adds to a document's score for each unit of its weight."""
        size = 25 + 75 * lengths * self.n_docs // self.n_terms
        return 1_000_000_000 * counts // (1000 * counts + 8 * size)


class Bucket:
    """Vectors of similar length: by document, and by term."""

    def __init__(self, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        at = runs(starts, sizes)
        self.rows, self.sizes = rows, sizes
        self.starts = np.cumsum(sizes) - sizes
        self.terms, self.impacts = terms[at], impacts[at]
        order = np.argsort(self.terms, kind="stable")
        self.holders = np.repeat(np.arange(len(rows)), sizes)[order]
        self.holder_ends = np.searchsorted(self.terms[order], np.arange(n_terms + 1))
        self.largest = np.zeros(n_terms, np.int64)
        np.maximum.at(self.largest, self.terms, self.impacts)

    def scores(self, terms: np.ndarray, weights: np.ndarray, dense: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Row and score of every document that reaches the score `least`, and perhaps of some that don't."""
        most = weights * self.largest[terms]
        order = np.argsort(most)
        needed = terms[order[np.cumsum(most[order]) >= least]]
        first = self.holder_ends[needed]
        held = np.zeros(len(self.rows), bool)
        held[self.holders[runs(first, self.holder_ends[needed + 1] - first)]] = True
        left = np.flatnonzero(held)
        if not len(left):
            return left, left
        sizes = self.sizes[left]
        at = runs(self.starts[left], sizes)
        return self.rows[left], np.add.reduceat(dense[self.terms[at]] * self.impacts[at], np.cumsum(sizes) - sizes)


class Results:
    """The best documents of each query so far; equal scores go by key, null last."""

    def __init__(self, block: QueryBlock, scorer: Scorer, most: int):
        self.scorer, self.most, self.queries = scorer, most, []
        for terms, repeats in block.queries:
            weights = repeats * scorer.weights[terms]
            self.queries.append((terms[weights > 0], weights[weights > 0]))
        self.best: list[list[tuple]] = [[] for _ in self.queries]

    def add(self, keys: pa.Array, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> None:
        """Search some documents, given by their terms one after another."""
        impacts = self.scorer.impacts(counts, np.repeat(lengths, sizes))
        starts = np.cumsum(sizes) - sizes
        rows = np.flatnonzero(sizes)
        norms = np.sqrt(np.add.reduceat(impacts.astype(float) ** 2, starts[rows])) if len(rows) else np.zeros(0)
        order = np.argsort(-norms)
        rows, norms = rows[order], norms[order]
        waiting = range(len(self.queries))
        dense = np.zeros(len(self.scorer.weights), np.int64)
        for first in range(0, len(rows), BUCKET):
            part = rows[first : first + BUCKET]
            bucket = Bucket(part, starts[part], sizes[part], terms, impacts, len(dense))
            still = []
            for at in waiting:
                its_terms, weights = self.queries[at]
                least = -self.best[at][-1][0] if len(self.best[at]) == self.most else 1
                # a little more than the exact product, since lengths are rounded
                if math.sqrt(float(np.sum(weights.astype(float) ** 2))) * norms[first] * (1 + 1e-9) < least:
                    continue
                still.append(at)
                dense[its_terms] = weights
                found, scores = bucket.scores(its_terms, weights, dense, least)
                dense[its_terms] = 0
                reach = scores >= least
                if reach.any():
                    self._keep(at, scores[reach], keys.take(pa.array(found[reach])).to_pylist())
            waiting = still

    def _keep(self, at: int, scores: np.ndarray, keys: list) -> None:
        new = ((-score, key is None, key) for score, key in zip(scores.tolist(), keys, strict=True))
        self.best[at] = heapq.nsmallest(self.most, [*self.best[at], *new], key=lambda x: x if x[2] is not None else x[:2])


def _best_documents(counted: DataFrame, block: QueryBlock, scorer: Scorer, query_type: str, most: int) -> DataFrame:
    """(number, query, key, score) of each query's best documents within each task."""
    context = counted.sparkSession.sparkContext
    shared, scoring = context.broadcast(block), context.broadcast(scorer)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, kind = Results(shared.value, scoring.value, most), None
        for batch in batches:
            kind = batch.column("key").type
            sizes = batch.column("terms").value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            for first, last in row_blocks(np.concatenate(([0], np.cumsum(sizes))), ENTRIES):
                part = batch.slice(first, last - first)
                terms, counts = (part.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("terms", "counts"))
                results.add(part.column("key"), part.column("n").to_numpy(), sizes[first:last], terms, counts)
        if kind is not None:
            at = pa.array(np.repeat(np.arange(len(results.best)), [len(best) for best in results.best]))
            keys, scores = ([row[part] for best in results.best for row in best] for part in (2, 0))
            columns = [pa.array(at.to_numpy() + shared.value.first), shared.value.keys.take(at), pa.array(keys, kind), pa.array(-np.array(scores, np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["number", "query", "key", "score"])

    key_type = counted.schema["key"].dataType.simpleString()
    return counted.mapInArrow(search, f"number long, query {query_type}, key {key_type}, score long")


def search_documents(docs: DataFrame, queries: DataFrame, doc_key: str = "doc_id", query_key: str = "item_id",
                     most: int = MOST_RESULTS) -> DataFrame:
    """The best documents of every query: query_key, rank (from 1), doc_key and score.

    Both tables hold a ``text`` and their key; other columns are ignored.  Documents
    score above 0 for each term that they share with the query, more for rare terms,
    repeated ones and short documents.  Equal scores are ranked by ascending key,
    null last.  A null or empty text has no terms, so it neither finds nor is found.
    Repeated documents are ranked one by one; equal query rows count once, and
    different texts under one query key are ranked separately.  Terms are told apart
    by 64-bit names.
    """
    query_type, doc_type = queries.schema[query_key].dataType.simpleString(), docs.schema[doc_key].dataType.simpleString()
    docs = docs.select(F.col(doc_key).alias("key"), "text")
    found = docs.sparkSession.createDataFrame([], f"number long, query {query_type}, key {doc_type}, score long")
    for block in _query_blocks(queries, query_key):
        counted = tables.save(term_counts(docs, block), "term-counts")
        n_docs, n_terms = counted.agg(F.count("n"), F.sum("n")).first()
        scorer = Scorer.of(n_docs, n_terms or 1, _document_frequencies(counted, len(block.names)))
        found = found.union(_best_documents(counted, block, scorer, query_type, most))
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return ranked.select(F.col("query").alias(query_key), "rank", F.col("key").alias(doc_key), "score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents of the corpus that are most like each benchmark item."""
    return search_documents(tables.read(spark, folder, "documents"), tables.read(spark, folder, "benchmark"))
