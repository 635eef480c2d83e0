"""Allow and block rules for page urls, matched by a sorted sweep.

A host written backwards (``com.example.www.``) turns "this host and all
subdomains" into a prefix, and a prefix into an interval of sorted keys.  Pages
are range-partitioned and sorted by that key; a task walks through pages and
rules together and keeps the rules whose interval it is in on a stack, outer
ones below inner ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import tables

#: (verdict, host, path) of the rules that the page report applies.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
#: Verdict where no rule fits.
OTHERWISE = "allow"
#: Rules that are broadcast at a time; more take further passes over the sorted pages.
RULES_AT_ONCE = 200_000

AUTHORITY = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def backwards(host: Column) -> Column:
    """Labels in reverse order, each with a dot behind it."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(rules: list[tuple[str, str, str, str]], rows: Iterator[tuple]) -> Iterator[tuple[str | None, str | None]]:
    """The longest rule for each (key, path, rule, verdict so far), rows and rules sorted by key."""
    stack: list[tuple[str, str, str, str]] = []
    following = 0
    for key, path, rule, verdict in rows:
        while stack and not key.startswith(stack[-1][0]):
            stack.pop()
        while following < len(rules) and rules[following][0] <= key:
            if key.startswith(rules[following][0]):
                stack.append(rules[following])
            following += 1
        fits = [(r[2], r[3]) for r in stack if path.startswith(r[1])]
        yield max([*fits, *([(rule, verdict)] if rule is not None else [])], key=lambda x: (len(x[0]), x[0], x[1]), default=(None, None))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = OTHERWISE) -> DataFrame:
    """Host, path, fitting rule and verdict of every page.

    Reads ``page_id`` and ``url``; other columns are ignored.  `rules` has verdict,
    host and path.  A rule fits its host and all subdomains where the url's path
    starts with its path; the longest (host and path together) wins, of equal
    rules the one whose verdict sorts last.  The host is what stands between the
    first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case.  A
    null url or one without ``://`` has an empty host and path and no rule, and
    pages without a rule get `otherwise`.  Null rules are ignored.
    """
    url = F.coalesce("url", F.lit(""))
    pages = pages.select("page_id", lower_ascii(F.regexp_extract(url, AUTHORITY, 1)).alias("host"), F.regexp_extract(url, AUTHORITY, 2).alias("path"))
    pages = pages.select("*", backwards(F.col("host")).alias("key"))
    pages = pages.repartitionByRange("key", "path", "page_id").sortWithinPartitions("key")
    judged = pages.select("*", F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))

    rules = rules.dropna(subset=["verdict", "host", "path"])
    rules = rules.select(backwards(F.col("host")).alias("key"), "path", F.concat("host", "path").alias("rule"), "verdict").distinct()
    parts = math.ceil(rules.count() / RULES_AT_ONCE)
    for part in range(parts):
        some = rules.filter(F.pmod(F.xxhash64("rule", "verdict"), F.lit(parts)) == part)
        shared = pages.sparkSession.sparkContext.broadcast(sorted(tuple(r) for r in some.collect()))

        def matched(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = (batch.column(c).to_pylist() for c in ("key", "path", "rule", "verdict"))
                found = list(_sweep(shared.value, zip(*columns, strict=True)))
                best = [pa.array([f[k] for f in found], pa.string()) for k in range(2)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:4], *best], batch.schema.names)

        judged = judged.mapInArrow(matched, judged.schema)
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages the url rules allow."""
    return judge_urls(tables.read(spark, folder, "pages"), spark.createDataFrame(RULES, "verdict string, host string, path string"))
