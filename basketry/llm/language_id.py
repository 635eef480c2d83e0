"""Language of a text by its words, backing off to ever shorter letter groups.

A known word counts with its log frequency in each language.  An unseen word
counts with those of its letter groups: the longest groups of which any is known.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm import tables

WORD = re.compile(r"[^\W\d_]+")
#: Different labelled texts that the model is fitted on, at most about so many, drawn by a hash of the text.
TRAINING_TEXTS = 60_000
#: Entries of the model for each language: words, and letter groups of each length.
MOST_WORDS, MOST_GROUPS = 50_000, 20_000
LONGEST_GROUP = 4
#: Counts that a task holds before it hands them on.
HELD = 500_000
UNKNOWN = "und"


def letter_groups(word: str, length: int) -> list[str]:
    """Groups of a word with its start and end marked, so that _a and a_ differ."""
    marked = f"_{word}_"
    return [marked[i : i + length] for i in range(len(marked) - length + 1)]


def _counted(batches: Iterator[pd.DataFrame], pieces) -> Iterator[pd.DataFrame]:
    counts: Counter = Counter()
    for batch in batches:
        for row in batch.itertuples(index=False):
            pieces(counts, *row)
            if len(counts) > HELD:
                yield _as_rows(counts)
                counts = Counter()
    yield _as_rows(counts)


def _as_rows(counts: Counter) -> pd.DataFrame:
    rows = ((lang, length, piece, n) for (lang, length, piece), n in counts.items())
    return pd.DataFrame(rows, columns=["lang", "length", "piece", "n"])


PIECES = "lang string, length int, piece string, n long"


def piece_counts(labelled: DataFrame) -> DataFrame:
    """How often each word (length 0) and letter group occurs in each language."""

    def count_words(counts: Counter, lang: str, text: str) -> None:
        for word, n in Counter(WORD.findall(text.lower())).items():
            counts[lang, 0, word] += n

    def count_groups(counts: Counter, lang: str, word: str, n: int) -> None:
        for length in range(1, LONGEST_GROUP + 1):
            for group in letter_groups(word, length):
                counts[lang, length, group] += n

    summed = lambda df: df.groupBy("lang", "length", "piece").agg(F.sum("n").alias("n"))
    texts = labelled.select("lang", "text").dropna()
    words = tables.save(summed(texts.mapInPandas(lambda b: _counted(b, count_words), PIECES)), "word-counts")
    groups = summed(words.select("lang", "piece", "n").mapInPandas(lambda b: _counted(b, count_groups), PIECES))
    return words.union(groups)


class LanguageModel:
    """Log frequencies of words and letter groups, one column per language."""

    def __init__(self, rows: pa.Table, totals: dict[tuple[str, int], int]):
        rows = list(zip(*(rows.column(c).to_pylist() for c in ("lang", "length", "piece", "n")), strict=True))
        self.languages = sorted({lang for lang, _ in totals})
        column = {lang: k for k, lang in enumerate(self.languages)}
        self.places: list[dict[str, int]] = [{} for _ in range(LONGEST_GROUP + 1)]
        for _, length, piece, _ in rows:
            self.places[length].setdefault(piece, -1)
        number = 0
        for places in self.places:
            for piece in places:
                places[piece] = number
                number += 1
        counts = np.zeros((number, len(self.languages)))
        lengths = np.repeat(np.arange(LONGEST_GROUP + 1), [len(p) for p in self.places])
        for lang, length, piece, n in rows:
            counts[self.places[length][piece], column[lang]] = n
        seen = np.array([[totals.get((lang, n), 0) for lang in self.languages] for n in range(LONGEST_GROUP + 1)])
        self.logs = np.log((counts + 0.5) / (seen[lengths] + 0.5 * (number + 1)))

    def _back_off(self, word: str) -> list[int]:
        """Places of the longest known letter groups of an unseen word."""
        for length in range(LONGEST_GROUP, 0, -1):
            known = self.places[length].get
            if found := [p for g in letter_groups(word, length) if (p := known(g)) is not None]:
                return found
        return []

    def predict(self, text: str | None) -> tuple[str, float]:
        words = WORD.findall((text or "").lower())
        if not self.languages or not any(c.isalpha() for word in words for c in word):
            return UNKNOWN, 0.0
        found = list(map(self.places[0].get, words))
        places = [p for p in found if p is not None]
        weights = [1.0] * len(places)
        for word in (w for w, p in zip(words, found, strict=True) if p is None):
            groups = self._back_off(word)
            places += groups
            weights += [1 / len(groups)] * len(groups) if groups else []
        total = np.array(weights) @ self.logs[np.array(places, np.int64)]
        best = int(np.argmax(total))
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def even_quota(sizes: list[int], most: int) -> float:
    """How many texts each language may give, so that all give `most` together and small ones give all."""
    for k, size in enumerate(sorted(sizes)):
        if size * (len(sizes) - k) >= most:
            return most / (len(sizes) - k)
        most -= size
    return float("inf")


def training_texts(labelled: DataFrame) -> DataFrame:
    """(text, lang) of about TRAINING_TEXTS different texts, spread evenly over the languages."""
    labelled = labelled.select("text", "lang").dropna()
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    quota = even_quota(list(sizes.values()), TRAINING_TEXTS)
    below = [(lang, int(min(1.0, quota / n) * (1 << 30))) for lang, n in sizes.items()]
    below = labelled.sparkSession.createDataFrame(below, "lang string, below long")
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.col("below")
    return labelled.join(F.broadcast(below), "lang").filter(drawn).select("text", "lang").distinct()


def fit(labelled: DataFrame) -> LanguageModel:
    """Fit on the training texts among the rows with a text and a lang; other columns are not read."""
    counts = tables.save(piece_counts(training_texts(labelled)), "language-pieces")
    totals = {(r["lang"], r["length"]): r["n"] for r in counts.groupBy("lang", "length").agg(F.sum("n").alias("n")).collect()}
    rank = F.row_number().over(Window.partitionBy("lang", "length").orderBy(F.desc("n"), "piece"))
    most = F.when(F.col("length") == 0, MOST_WORDS).otherwise(MOST_GROUPS)
    return LanguageModel(counts.withColumn("rank", rank).filter(F.col("rank") <= most).drop("rank").toArrow(), totals)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc, lang_pred, score) of every row, from its text alone.

    ``doc`` holds the other columns.  The score is the winner's share of the
    likelihood.  A text without a letter, or null, is ``und`` with score 0; so is
    every text if the model has seen no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in text], columns=["lang_pred", "score"])

    rest = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    found = docs.select(F.struct(*rest).alias("doc"), predict("text").alias("found"))
    return found.select("doc", "found.lang_pred", "found.score")


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, with a fifth of them held out of the fit."""
    docs = tables.read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit(docs.filter(~held_out))
    found = identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc.doc_id", "doc.held_out", "lang_pred", "score")
