"""Near-duplicate documents by SimHash, found with covering bit masks.

Pagh's covering construction ("Locality-sensitive hashing without false
negatives", 2016) gives every bit position a random non-zero vector of
``radius + 1`` bits.  Each non-zero vector v makes one mask: the positions whose
vector has an odd overlap with v.  Any ``radius`` differing positions leave some
v with no overlap at all, so two fingerprints within the radius agree under at
least one of the 2^(radius+1) - 1 masks.  No pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import tables
from basketry.llm.components import component_labels
from basketry.llm.text_bytes import text_buffer

BITS = 64
SEED = 42
#: Different fingerprints of one bucket that a task compares; larger buckets split under more masks.
BUCKET = 4096
#: Shingles hashed at a time, so that a long text needs little memory.
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the lower-cased words' shingles; each bit follows the majority."""
    words = text.lower().split()  # of bytes: A-Z only, and the six ASCII white-space characters
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    reach = min(shingle, len(words)) - 1
    ends = ends[reach:]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(ends), BLOCK):
        places = zip(starts[at : at + BLOCK].tolist(), ends[at : at + BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in places], np.dtype("<u8"))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, row, print) of every document."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = text_buffer(batch.column("text"))
            text = memoryview(data)
            prints = [fingerprint(text[a:b].tobytes(), shingle) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            column = pa.array(np.array(prints, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row"), column], ["doc_id", "row", "print"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", tables.row_key().alias("row"), "text")
    return rows.mapInArrow(hashed, f"doc_id {kind}, row long, print long")


def covering_masks(radius: int, level: int) -> list[int]:
    """Masks under which any two values within `radius` bits agree at least once."""
    vectors = np.random.default_rng(level).integers(1, 2 ** (radius + 1), BITS)
    odd = lambda v: np.array([bin(v & int(x)).count("1") % 2 for x in vectors], np.uint8)
    masks = [np.packbits(odd(v), bitorder="little").view("<i8")[0] for v in range(1, 2 ** (radius + 1))]
    return [int(m) for m in masks]


def _bucket_links(prints: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is within `radius` bits, one for each value that is reached."""
    left = prints
    while len(left) > 1:
        front, left = [left[0]], left[1:]
        while front and len(left):
            one = front.pop()
            near = np.bitwise_count(left ^ one) <= radius
            if near.any():
                found = left[near]
                yield from ((int(one), int(x)) for x in found)
                front.extend(found)
                left = left[~near]


def _links(buckets: DataFrame, radius: int) -> DataFrame:
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        columns = (np.concatenate([b.column(k).to_numpy() for b in held]) for k in ("mask", "bucket", "print"))
        mask, bucket, prints = columns
        order = np.lexsort((prints, bucket, mask))
        mask, bucket, prints = mask[order], bucket[order], prints[order].view(np.uint64)
        heads = np.flatnonzero(np.concatenate(([True], (mask[1:] != mask[:-1]) | (bucket[1:] != bucket[:-1]))))
        ends = np.concatenate((heads[1:], [len(mask)]))
        several = ends - heads > 1
        pairs = [p for a, b in zip(heads[several], ends[several], strict=True) for p in _bucket_links(prints[a:b], radius)]
        if pairs:
            pairs = np.array(pairs, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return buckets.repartition("mask", "bucket").mapInArrow(linked, "a long, b long")


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all values of ``print`` within `radius` bits of each other.

    A bucket of more than BUCKET values is split under a further set of masks
    that covers the radius as well.  The free bits halve each time, and with n
    free bits a bucket holds at most 2^n different values, so this ends.
    """

    def masked(rows: DataFrame, level: int) -> DataFrame:
        masks = F.explode(F.array(*[F.lit(m) for m in covering_masks(radius, level)]))
        rows = rows.select("print", "mask", masks.alias("next"))
        mask = F.col("mask").bitwiseOR(F.col("next"))
        return rows.select("print", mask.alias("mask"), F.col("print").bitwiseAND(mask).alias("bucket")).distinct()

    rows, links, level = prints.select("print", F.lit(0).cast("long").alias("mask")).distinct(), [], 0
    while True:
        rows = masked(rows, level)
        crowded = rows.groupBy("mask", "bucket").count().filter(F.col("count") > BUCKET).drop("count")
        crowded = tables.save(crowded, "crowded-buckets")
        if crowded.isEmpty():
            break
        links.append(_links(rows.join(crowded, ["mask", "bucket"], "left_anti"), radius))
        rows, level = rows.join(crowded, ["mask", "bucket"], "left_semi"), level + 1
    links.append(_links(rows, radius))
    all_links = links[0]
    for more in links[1:]:
        all_links = all_links.union(more)
    return all_links


def near_duplicate_groups(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of `radius` bits or fewer.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: doc_id, row (a key of id and text), print (the fingerprint as
    a signed long), component (a key of the group, never null) and component_id,
    the smallest doc_id that can be reached.
    A null or blank text has fingerprint zero and links like any other; null
    ids never name a component; an empty table gives an empty result.
    """
    found = tables.save(fingerprints(docs, shingle), "fingerprints")
    first = found.groupBy("print").agg(F.min("doc_id").alias("first"))
    labels = component_labels(near_links(first, radius)).withColumnRenamed("node", "print")
    named = first.join(labels, "print", "left").withColumn("component", F.coalesce("component", "print"))
    named = tables.save(named, "fingerprint-components")
    lowest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return found.join(named.join(lowest, "component").select("print", "component", "component_id"), "print", "left")


def simhash_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document of the corpus."""
    groups = near_duplicate_groups(tables.read(spark, folder, "documents"), shingle=3, radius=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
