"""Phrases whose words stand together more often than apart, by language.

Phrases are counted one length after the other; a phrase is only worth counting if
the two shorter ones that it consists of are frequent.  The counts of all lengths
then lie side by side in two orders: sorted by what a phrase begins with, and by
what it ends with.  Merging a phrase's row with the rows of its beginnings, of its
endings and of the phrases one word longer gives all that its score needs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm import tables
from basketry.llm.text_bytes import LOWER, byte_table, pair_names, row_blocks, runs, text_buffer, words

#: Bytes that end a piece of text, and bytes of words; white space besides them only parts words.
ENDS_PIECE = byte_table(lambda b: b in b".,;:!?\n\x0b\x0c\r")
IS_PHRASE_WORD = byte_table(lambda b: b not in b" \t.,;:!?\n\x0b\x0c\r")
LONGEST = 4
LEAST_COUNT = 30
MOST_PHRASES = 2000
BLOCK = 4 << 20
#: Phrases are first counted by so many bits of their names, which is half the data to shuffle and still tells nearly all apart.
SHORT_BITS = 40
SLOT_BITS = 27


class NameFilter:
    """Which short names may be frequent: a bitmap of fixed size, whatever the number of names.

    A name sets the bits of its two ends, so a frequent one is always found; some
    others are too, which costs time but no correctness.
    """

    def __init__(self):
        self.bits = np.zeros(1 << (SLOT_BITS - 6), np.int64)

    def add(self, names: DataFrame) -> None:
        """Take in a table of names, of any size; the tasks combine their bits before they arrive here."""
        low, high = F.col("name").bitwiseAND(F.lit((1 << SLOT_BITS) - 1)), F.shiftright("name", SHORT_BITS - SLOT_BITS)
        slots = names.select(F.explode(F.array(low, high)).alias("slot"))
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("slot").bitwiseAND(F.lit(63)).cast("int"))
        found = slots.groupBy(F.shiftright("slot", 6).alias("place")).agg(F.bit_or(bit).alias("bits")).toArrow()
        self.bits[found["place"].to_numpy()] |= found["bits"].to_numpy()

    def has(self, names: np.ndarray) -> np.ndarray:
        return self._is_set(names & ((1 << SLOT_BITS) - 1)) & self._is_set(names >> (SHORT_BITS - SLOT_BITS))

    def _is_set(self, slots: np.ndarray) -> np.ndarray:
        return (self.bits[slots >> 6] >> (slots & 63)) & 1 > 0


def short_names(names: np.ndarray) -> np.ndarray:
    return (names >> np.uint64(64 - SHORT_BITS)).astype(np.int64)


def _language_names(languages: pa.Array) -> tuple[np.ndarray, list[str]]:
    """Each row's language by number, and the languages."""
    coded = languages.cast(pa.string()).fill_null("und").dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.to_pylist()


class Block:
    """The words of some rows, and where phrases of each length begin."""

    def __init__(self, offsets: np.ndarray, data: np.ndarray, language: np.ndarray, languages: list[str]):
        self.data = data
        self.starts, self.ends, names = words(offsets, data, IS_PHRASE_WORD)
        row = np.searchsorted(offsets[1:], self.starts, "right")
        self.language = language[row]
        seeds = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in languages]
        self.names = pair_names(np.array(seeds, np.uint64)[self.language], names)
        breaks = np.cumsum(ENDS_PIECE[data], dtype=np.int32)
        self.joined = row[1:] == row[:-1]
        self.joined &= breaks[self.starts[1:]] == breaks[self.ends[:-1] - 1]

    def phrases(self, frequent: NameFilter, filtered: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(length, first words, names) of all phrases whose shorter parts may be frequent.

        Phrases of up to `filtered` words are in `frequent` themselves.
        """
        names, alive = self.names, np.ones(len(self.names), bool)
        for length in range(1, LONGEST + 1):
            if length > 1:
                names = pair_names(names[:-1], names[1:])
                alive = alive[:-1] & alive[1:] & self.joined[: len(names)]
            at = np.flatnonzero(alive)
            if length <= filtered:
                at = at[frequent.has(short_names(names[at]))]
                alive = np.zeros(len(names), bool)
                alive[at] = True
            yield length, at, names[at]
            if length > filtered or not len(at):
                return

    def texts(self, at: np.ndarray, length: int) -> pa.Array:
        """The phrases that begin at some words: lower-cased, with single spaces."""
        word = (at[:, None] + np.arange(length)).ravel()
        sizes = self.ends[word] - self.starts[word] + 1
        text = LOWER[self.data[np.minimum(runs(self.starts[word], sizes), len(self.data) - 1)]]
        ends = np.cumsum(sizes)
        text[ends - 1] = ord(" ")
        last = np.zeros(len(text), bool)
        last[ends[length - 1 :: length] - 1] = True
        offsets = np.concatenate(([0], ends[length - 1 :: length] - np.arange(1, len(at) + 1))).astype(np.int32)
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(text[~last]))


def _blocks(batch: pa.RecordBatch) -> Iterator[Block]:
    offsets, data = text_buffer(batch.column("text"))
    language, languages = _language_names(batch.column("lang"))
    for first, last in row_blocks(offsets, BLOCK):
        yield Block(offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]], language[first:last], languages)


def _frequent_names(docs: DataFrame, least: int) -> NameFilter:
    """The names of all phrases below the greatest length that stand `least` times in a language, and of few others."""
    frequent = NameFilter()
    for length in range(1, LONGEST):
        shared = docs.sparkSession.sparkContext.broadcast(frequent)

        def count(batches: Iterator[pa.RecordBatch], length=length, shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in _blocks(batch):
                    for reached, _, names in block.phrases(shared.value, length - 1):
                        if reached == length:
                            found, counts = np.unique(short_names(names), return_counts=True)
                            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], ["name", "count"])

        counted = docs.mapInArrow(count, "name long, count long").groupBy("name").agg(F.sum("count").alias("count"))
        frequent.add(counted.filter(F.col("count") >= least).select("name"))
        shared.unpersist()
    return frequent


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """(lang, length, phrase, count) of all phrases that stand `least` times in a language, and each language's number of words.

    The latter has length 0 and an empty phrase.
    """
    docs = docs.select("text", "lang")
    shared = docs.sparkSession.sparkContext.broadcast(_frequent_names(docs, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, languages = _language_names(batch.column("lang"))
            for block in _blocks(batch):
                totals = np.bincount(block.language, minlength=len(languages))
                parts = [(np.arange(len(languages)), 0, pa.array([""] * len(languages)), totals)]
                for length, at, names in block.phrases(shared.value, LONGEST - 1):
                    _, first, counts = np.unique(names, return_index=True, return_counts=True)
                    parts.append((block.language[at[first]], length, block.texts(at[first], length), counts))
                for language, length, phrases, counts in parts:
                    columns = [pa.array(languages, pa.string()).take(pa.array(language)), pa.array(np.full(len(counts), length, np.int32)), phrases, pa.array(counts)]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "length", "phrase", "count"])

    counted = docs.mapInArrow(count, "lang string, length int, phrase string, count long")
    counted = counted.groupBy("lang", "length", "phrase").agg(F.sum("count").alias("count"))
    return counted.filter((F.col("count") >= least) | (F.col("length") == 0))


def _part(first: int, length) -> F.Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, most: int = MOST_PHRASES) -> DataFrame:
    """The strongest phrases of two to four words in each language.

    Reads ``text`` and ``lang``; a null language is ``und``.  Returns lang, rank (from
    1), phrase, a (its occurrences), l and r (those of the two parts that it is cut
    into), n (the language's words) and score, 2,000,000 * a / (l + r) rounded down for
    the cut where that is lowest.  Equal scores are ranked by a, then by phrase.  A
    phrase is left out if a phrase one word longer stands at least 80% as often.  Null
    and empty texts hold no words, repeated rows count each time, and an empty table
    gives an empty result.
    """
    counts = tables.save(phrase_counts(docs, least), "phrase-counts")
    phrases = counts.filter("length > 0")
    candidates = phrases.filter("length > 1")

    # every cut of a phrase, merged with the counts of its beginning and of its ending
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = cuts.withColumn("begins", _part(1, F.col("k"))).withColumn("ends", _part(F.col("k") + 1, F.col("length") - F.col("k")))
    begins = phrases.select("lang", F.col("phrase").alias("begins"), F.col("count").alias("l"))
    ends = phrases.select("lang", F.col("phrase").alias("ends"), F.col("count").alias("r"))
    cuts = cuts.join(begins.hint("merge"), ["lang", "begins"]).join(ends.hint("merge"), ["lang", "ends"])
    score = F.expr("(CAST(2000000 AS DECIMAL(7, 0)) * CAST(count AS DECIMAL(19, 0))) DIV (CAST(l AS DECIMAL(19, 0)) + r)")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", F.col("count").alias("a")).agg(lowest)

    # the most frequent phrase one word longer, before or behind
    longer = phrases.filter("length > 2").select(
        "lang", "count", F.explode(F.array(_part(1, F.col("length") - 1), _part(2, F.col("length") - 1))).alias("phrase"),
    )
    longer = longer.groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    scored = scored.join(longer.hint("merge"), ["lang", "phrase"], "left").filter("longer IS NULL OR 5 * longer < 4 * a")

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= most)
    sizes = counts.filter("length = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def phrase_report(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language of the corpus."""
    return collocations(tables.read(spark, folder, "documents"))
