"""Words that tell toxic texts from trusted ones, and the worst passage of a text by them.

A few insults hardly move the average of a long text, so they are looked for on
their own.  A word's evidence is how much larger its share of toxic texts is than
its share of trusted ones, as a difference of logarithms, less twice its standard
error: words seen in one or two texts say nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm import tables
from basketry.llm.text_bytes import row_blocks, text_buffer, words

#: Words of a passage.
PASSAGE = 50
STANDARD_ERRORS = 2.0
#: A telling word makes up at least one in so many of the toxic texts' words, each counted once
#: a text.  So there are at most this many, 16 bytes each.
RAREST = 1 << 20
BLOCK = 16 << 20
#: A name that every text has, so that its count is the number of texts.
ANY = 0


def _word_blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First and last row of each block of texts, and the row in it and name of each word."""
    offsets, data = text_buffer(column)
    for first, last in row_blocks(offsets, BLOCK):
        inner = offsets[first : last + 1] - offsets[first]
        starts, _, names = words(inner, data[offsets[first] : offsets[last]])
        yield first, last, np.searchsorted(inner[1:], starts, "right"), names.view(np.int64)


def _places(known: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which names are among the sorted known ones, and where those stand there."""
    if not len(known):
        return np.zeros(len(names), bool), np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(known, names), len(known) - 1)
    found = known[place] == names
    return found, place[found]


def _texts_by_word(shared=None):
    """In how many texts of a block each word stands, and ANY; only `shared` words, if given."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, text, names in _word_blocks(batch.column("text")):
                if shared is not None:
                    found, _ = _places(shared.value, names)
                    text, names = text[found], names[found]
                order = np.argsort(names, kind="stable")
                text, names = text[order], names[order]
                new = np.ones(len(names), bool)
                new[1:] = (names[1:] != names[:-1]) | (text[1:] != text[:-1])
                different, times = np.unique(names[new], return_counts=True)
                columns = [np.append(different, ANY), np.append(times, last - first)]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["word", "texts"])

    return count


def _counted(texts: DataFrame, shared=None) -> DataFrame:
    return texts.mapInArrow(_texts_by_word(shared), "word long, texts long").groupBy("word").agg(F.sum("texts").alias("texts"))


def telling_words(toxic: DataFrame, trusted: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted names of the words that speak for a toxic text, and their evidence.

    Both tables have a ``text`` column.  Toxic texts that repeat count once; repeats
    of trusted ones only make their words tell less.
    """
    counted = tables.save(_counted(toxic.select("text").dropna().distinct()), "toxic-words")
    least = (counted.filter(F.col("word") != ANY).agg(F.sum("texts")).first()[0] or 0) / RAREST
    found = counted.filter((F.col("texts") >= max(least, 2)) | (F.col("word") == ANY)).orderBy("word").toArrow()
    names, bad = (found.column(c).to_numpy() for c in ("word", "texts"))
    if not len(names):
        return names, np.zeros(0)
    shared = toxic.sparkSession.sparkContext.broadcast(names)
    also = _counted(trusted.select("text").dropna(), shared).toArrow()
    good = np.zeros(len(names))
    good[np.searchsorted(names, also.column("word").to_numpy())] = also.column("texts").to_numpy()
    bad, good, every = bad + 0.5, good + 0.5, np.searchsorted(names, ANY)
    evidence = np.log(bad / bad[every]) - np.log(good / good[every]) - STANDARD_ERRORS * np.sqrt(1 / bad + 1 / good)
    return names[evidence > 0], evidence[evidence > 0]


def _worst(evidence: np.ndarray, text: np.ndarray, rows: int) -> np.ndarray:
    """The highest sum of evidence over PASSAGE words in a row of each text."""
    total = np.concatenate(([0.0], np.cumsum(evidence)))
    ends = np.searchsorted(text, np.arange(rows), "right")
    start = np.flatnonzero(evidence)
    sums = total[np.minimum(start + PASSAGE, ends[text[start]])] - total[start]
    worst = np.zeros(rows)
    np.maximum.at(worst, text[start], sums)
    return worst.round(6)


def worst_passages(texts: DataFrame, telling: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """`texts` with ``insult``, the evidence in its worst passage, in place of ``text``; 0 without telling words."""
    shared = texts.sparkSession.sparkContext.broadcast(telling)
    others = [c for c in texts.columns if c != "text"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights = shared.value
        for batch in batches:
            worst = np.zeros(batch.num_rows)
            for first, last, text, names in _word_blocks(batch.column("text")):
                found, place = _places(known, names)
                evidence = np.zeros(len(names))
                evidence[found] = weights[place]
                worst[first:last] = _worst(evidence, text, last - first)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(worst)], [*others, "insult"])

    return texts.mapInArrow(weigh, T.StructType([*(texts.schema[c] for c in others), T.StructField("insult", T.DoubleType())]))
