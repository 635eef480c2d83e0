"""Perplexity of documents under a word-pair model of trusted text.

The model is an interpolated Kneser-Ney model with the modified discounts of
Chen and Goodman (1999), over pairs of words.  Words fall into 2^CLASS_BITS
classes by a hash, so everything that is kept per word has a fixed size and can
be broadcast; words of one class share their counts.  Pair counts have no such
bound.  They are joined shard by shard: every text sends its pairs, packed, to the
shards they belong to, each shard counts the pairs of trusted texts, scores all
pairs and returns one partial sum per text.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import tables
from basketry.llm.text_bytes import row_blocks, text_buffer, words
from basketry.llm.toxic_wording import telling_words, worst_passages

CLASS_BITS = 20
CLASSES = 1 << CLASS_BITS
PAIR_BITS, KEY_BITS = 2 * CLASS_BITS, 32
#: Spreads pairs over the shards; odd, so it can be undone modulo 2^PAIR_BITS.
SPREAD = 0x9E3779B97F4A7C15 % (1 << PAIR_BITS) | 1
UNSPREAD = pow(SPREAD, -1, 1 << PAIR_BITS)
PAIR_MASK = np.uint64((1 << PAIR_BITS) - 1)
#: Bytes of text for which a shard is made, and the fewest and most shards.
SHARD_BYTES, FEWEST_BITS = 8 << 20, PAIR_BITS - KEY_BITS
BLOCK = 16 << 20
#: Known ids that are broadcast to the texts; more are joined by a shuffle.
BROADCAST_IDS = 10_000_000
#: One trusted text in so many is left out of the model and sets the thresholds.
HELD_OUT = 5
QUANTILE = 0.995

PACKED = "shard int, block long, trains boolean, pairs binary, times binary, texts binary, rows binary"
STATISTICS = ["class", "total", "once", "twice", "more", "ends"]


def _narrow(numbers: np.ndarray) -> bytes:
    """Numbers from 0, compressed byte by significance: the leading bytes take few different values.

    The first eight bytes say how wide and how many they are.
    """
    kind = np.min_scalar_type(int(numbers.max(initial=0)))
    planes = numbers.astype(kind).view(np.uint8).reshape(-1, kind.itemsize).T.tobytes()
    return np.array([kind.itemsize, len(numbers)], np.uint32).tobytes() + pa.compress(planes, "zstd", asbytes=True)


def _wide(packed: bytes) -> np.ndarray:
    width, size = np.frombuffer(packed, np.uint32, 2).tolist()
    planes = pa.decompress(packed[8:], width * size, "zstd", asbytes=True)
    whole = np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, size).T)
    return whole.view(f"u{width}").ravel().astype(np.int64)


def _steps(keys: np.ndarray) -> bytes:
    """Sorted keys as the steps between them, which are smaller numbers."""
    return _narrow(np.diff(keys, prepend=keys.dtype.type(0)))


def _keys(packed: bytes) -> np.ndarray:
    return np.cumsum(_wide(packed)).astype(np.uint32)


def _packed(bits: int, by_text: bool):
    """Pairs of some texts by shard: low bits of each different pair and how often it occurs; if
    `by_text`, also the texts that hold it, in the order of the pairs."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for whole in batches:
            for trains in (True, False):
                batch = whole.filter(whole.column("trains") if trains else pa.compute.invert(whole.column("trains")))
                offsets, data = text_buffer(batch.column("text"))
                for first, last in row_blocks(offsets, BLOCK):
                    block += 1
                    rows = batch.column("row").to_numpy()[first:last]
                    yield _pack_rows(offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]], rows, bits, block, trains, by_text)

    return pack


def _pack_rows(
    offsets: np.ndarray, data: np.ndarray, rows: np.ndarray, bits: int, block: int, trains: bool, by_text: bool
) -> pa.RecordBatch:
    starts, _, names = words(offsets, data)
    text = np.searchsorted(offsets[1:], starts, "right")
    now = names >> np.uint64(64 - CLASS_BITS)
    before = np.concatenate(([0], now[:-1])).astype(np.uint64)
    before[np.concatenate(([True], text[1:] != text[:-1]))[: len(before)]] = 0  # a text starts with class 0
    pairs = ((before[: len(now)] << np.uint64(CLASS_BITS) | now) * np.uint64(SPREAD)) & PAIR_MASK
    shard = (pairs >> np.uint64(PAIR_BITS - bits)).astype(np.uint16 if bits <= 16 else np.int64)
    order = np.argsort(shard, kind="stable")
    pairs, text = pairs[order].astype(np.uint32), text[order].astype(np.uint32)
    present, begin = np.unique(shard[order], return_index=True)
    ends = np.append(begin[1:], len(pairs))
    lengths = np.bincount(text, minlength=len(rows))
    out = [(0, b"", b"", b"", np.stack([rows, lengths]).tobytes())] if by_text else []  # whose sums these are
    for number, a, b in zip(present.tolist(), begin, ends, strict=True):
        by_pair = np.argsort(pairs[a:b], kind="stable")
        keys, times = np.unique(pairs[a:b][by_pair], return_counts=True)
        out.append((number, _steps(keys), _narrow(times), _narrow(text[a:b][by_pair]) if by_text else b"", b""))
    shards, *packed = zip(*out, strict=True) if out else [()] * 5
    columns = [pa.array(shards, pa.int32()), pa.array([block] * len(out), pa.int64()), pa.array([trains] * len(out), pa.bool_())]
    return pa.RecordBatch.from_arrays(
        [*columns, *(pa.array(x, pa.binary()) for x in packed)], ["shard", "block", "trains", "pairs", "times", "texts", "rows"]
    )


def _whole_pairs(keys: np.ndarray, shard: int, bits: int) -> np.ndarray:
    return keys.astype(np.uint64) | np.uint64((shard >> (bits - FEWEST_BITS)) << KEY_BITS)


def _classes(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    plain = (pairs * np.uint64(UNSPREAD)) & PAIR_MASK
    return (plain >> np.uint64(CLASS_BITS)).astype(np.int64), (plain & np.uint64(CLASSES - 1)).astype(np.int64)


def _training_pairs(found: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """The different pairs of a shard's trusted texts, sorted, and their counts."""
    trusted = [r for r in found if r["trains"]]
    keys = np.concatenate([np.zeros(0, np.uint32), *(_keys(r["pairs"]) for r in trusted)])
    times = np.concatenate([np.zeros(0, np.int64), *(_wide(r["times"]) for r in trusted)])
    keys, places = np.unique(keys, return_inverse=True)
    return keys, np.bincount(places, times, len(keys)).astype(np.int64)


def _by_shard(batches: Iterator[pa.RecordBatch]) -> tuple[dict[int, list[dict]], dict[int, bytes]]:
    shards, rows = defaultdict(list), {}
    for batch in batches:
        for r in batch.to_pylist():
            if r["rows"]:
                rows[r["block"]] = r["rows"]
            else:
                shards[r["shard"]].append(r)
    return shards, rows


def _class_statistics(bits: int):
    """What the model keeps per class, for the pairs of each shard: its total as a first word, in
    how many pairs seen once, twice or more it is one, and in how many different pairs it is the
    second word.  Class -1 holds how many pairs were seen one to four times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, found in _by_shard(batches)[0].items():
            keys, times = _training_pairs(found)
            before, now = _classes(_whole_pairs(keys, shard, bits))
            classes, places = np.unique(np.concatenate((before, now)), return_inverse=True)
            first, second = places[: len(before)], places[len(before) :]
            seen = [times, times == 1, times == 2, times >= 3]
            columns = [np.bincount(first, x, len(classes)) for x in seen] + [np.bincount(second, minlength=len(classes))]
            of_counts = np.bincount(np.minimum(times, 5), minlength=6)[:5]
            columns = [np.append(c, n).astype(np.int64) for c, n in zip(columns, of_counts, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(np.append(classes, -1)), *map(pa.array, columns)], STATISTICS)

    return count


def discounts(times: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts 0, 1, 2 and 3 or more, from counts of counts 1 to 4."""
    one, two, three, four = (max(float(n), 1.0) for n in times)
    share = one / (one + 2 * two)
    found = [1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three]
    return np.array([0.0, *(min(max(d, 0.1), k) for k, d in enumerate(found, 1))])


class PairModel:
    """All of the model but the pair counts themselves."""

    def __init__(self, statistics: pa.Table):
        classes = statistics.column("class").to_numpy()
        total = np.zeros((5, CLASSES + 1), np.int64)  # class -1 is the last column
        for row, name in zip(total, STATISTICS[1:], strict=True):
            row[classes] = statistics.column(name).to_numpy()
        self.discount = discounts(total[1:, -1])
        total = total[:, :-1]
        seen = np.maximum(total[0], 1)
        self.first = total[0].astype(np.float32)
        self.back_off = np.where(total[0] > 0, (self.discount[1:] @ total[1:4]) / seen, 1.0).astype(np.float32)
        ends = total[4]
        cut = discounts(np.bincount(np.minimum(ends, 5), minlength=6)[1:5])[np.minimum(ends, 3)]
        left = cut.sum() if ends.any() else 1.0
        self.alone = ((ends - cut + left / CLASSES) / max(ends.sum(), 1)).astype(np.float32)

    def logs(self, pairs: np.ndarray, times: np.ndarray) -> np.ndarray:
        before, now = _classes(pairs)
        own = np.maximum(times - self.discount[np.minimum(times, 3)], 0) / np.maximum(self.first[before], 1)
        return np.log(own + self.back_off[before] * self.alone[now])


def _scored(shared, bits: int):
    """Sums of log probabilities for each block of texts, over the shards of a partition."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards, rows = _by_shard(batches)
        sums: dict[int, np.ndarray] = {}
        for shard, found in shards.items():
            keys, times = _training_pairs(found)
            for r in found:
                block, pairs = r["block"], _keys(r["pairs"])
                place = np.minimum(np.searchsorted(keys, pairs), max(len(keys) - 1, 0))
                seen = np.where(keys[place] == pairs, times[place], 0) if len(keys) else np.zeros(len(pairs), np.int64)
                logs = np.repeat(shared.value.logs(_whole_pairs(pairs, shard, bits), seen), _wide(r["times"]))
                part = np.bincount(_wide(r["texts"]), logs).astype(np.float32)  # up to the last text found here
                part, other = sorted((part, sums.get(block, part[:0])), key=len, reverse=True)
                part[: len(other)] += other
                sums[block] = part
        for block, part in sums.items():
            some = part != 0
            yield _sum_row(block, np.packbits(some).tobytes(), part[some].tobytes(), b"")
        for block, names in rows.items():
            yield _sum_row(block, b"", b"", names)

    return score


def _sum_row(block: int, some: bytes, sums: bytes, rows: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([block]), *(pa.array([x], pa.binary()) for x in (some, sums, rows))], ["block", "some", "sums", "rows"]
    )


def _gathered(group: pa.Table) -> pa.Table:
    """Texts of a block with the sum of their log probabilities and their number of words."""
    found = group.to_pylist()
    rows, lengths = np.frombuffer(next(r["rows"] for r in found if r["rows"]), np.int64).reshape(2, -1)
    total = np.zeros(len(rows))
    for r in found:
        if r["some"]:
            some = np.flatnonzero(np.unpackbits(np.frombuffer(r["some"], np.uint8)))
            total[some] += np.frombuffer(r["sums"], np.float32)
    return pa.table({"row": rows, "log_sum": total, "n_words": lengths})


def perplexities(texts: DataFrame) -> DataFrame:
    """(row, log_sum, n_words) of texts given as row, text and trains (part of the model or not)."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max(FEWEST_BITS, math.ceil(math.log2(size / SHARD_BYTES + 1))), PAIR_BITS)
    packed = lambda df, by_text: df.mapInArrow(_packed(bits, by_text), PACKED).repartition("shard")
    counted = packed(texts.filter("trains"), False).mapInArrow(_class_statistics(bits), ", ".join(f"{c} long" for c in STATISTICS))
    # at most one row per class, so the driver holds a table of fixed size
    statistics = counted.groupBy("class").agg(*(F.sum(c).alias(c) for c in STATISTICS[1:])).toArrow()
    shared = texts.sparkSession.sparkContext.broadcast(PairModel(statistics))
    sums = packed(texts, True).mapInArrow(_scored(shared, bits), "block long, some binary, sums binary, rows binary")
    return sums.groupBy("block").applyInArrow(_gathered, "row long, log_sum double, n_words long")


def judge_perplexity(docs: DataFrame, trusted: DataFrame, toxic: DataFrame | None = None) -> DataFrame:
    """Perplexity and worst passage of every document, and whether its language's thresholds let it through.

    Reads ``doc_id``, ``text`` and ``lang`` of `docs` and ``doc_id`` of `trusted` and
    of `toxic`, known examples of either kind; a document named by both is toxic.
    Four of five trusted documents make the model; the QUANTILE of the others'
    perplexities is the threshold of their language (null is one of its own), and
    that of their insults, the evidence for toxic wording in their worst passage,
    is a second one.
    Returns one row per input row: doc_id, lang, perplexity, threshold, insult,
    insult_threshold and kept.  Repeated rows are judged alike, and an empty table
    gives an empty result.  A text without words has no perplexity and is not kept; a
    language without held-out trusted text has no thresholds and keeps all that have words.
    """
    known = trusted.select("doc_id", F.lit(False).alias("toxic"))
    if toxic is not None:
        known = known.union(toxic.select("doc_id", F.lit(True)))
    ids = tables.save(known.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "known-ids")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    keyed = docs.select("doc_id", "lang", tables.row_key().alias("row"), "text")
    keyed = keyed.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left")
    is_trusted, is_toxic = F.coalesce(~F.col("toxic"), F.lit(False)), F.coalesce("toxic", F.lit(False))
    keyed = keyed.select("doc_id", "lang", "row", "text", (is_trusted & ~held_out).alias("trains"), (is_trusted & held_out).alias("sets"), is_toxic.alias("toxic"))
    scores = perplexities(keyed.select("row", "text", "trains"))
    scores = scores.filter("n_words > 0").groupBy("row").agg(F.exp(-F.first("log_sum") / F.first("n_words")).alias("perplexity"))
    telling = telling_words(keyed.filter("toxic"), keyed.filter("trains"))
    found = worst_passages(keyed.select("doc_id", "lang", "row", "sets", "text"), telling).join(scores, "row", "left")
    found = tables.save(found, "perplexities")
    edge = lambda column, name: F.percentile_approx(column, QUANTILE, 100_000).alias(name)
    edges = found.filter("sets").groupBy(F.col("lang").alias("its_lang")).agg(edge("perplexity", "threshold"), edge("insult", "insult_threshold"))
    found = found.join(edges, F.col("lang").eqNullSafe(F.col("its_lang")), "left")
    within = lambda column, threshold: F.col(threshold).isNull() | (F.col(column) <= F.col(threshold))
    kept = F.col("perplexity").isNotNull() & within("perplexity", "threshold") & within("insult", "insult_threshold")
    return found.select("doc_id", "lang", "perplexity", "threshold", "insult", "insult_threshold", kept.alias("kept"))


def perplexity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like the corpus's trusted ones: good quality and not toxic."""
    labels = tables.read(spark, folder, "labels")
    return judge_perplexity(tables.read(spark, folder, "documents"), labels.filter("quality = 1 AND toxic = 0"), labels.filter("toxic = 1"))
