"""Quality rules on text statistics, with robust outlier rejection per language and source.

Statistics and estimates are plain DataFrame and SQL expressions.  For each
language and source the minimum-covariance-determinant estimate (Rousseeuw and
Van Driessen, 1999) describes the bulk of the documents: starting from two rough
guesses, mean and covariance are fitted again and again to the KEEP share of
documents nearest to the last fit, and the fit with the smaller determinant
wins.  Documents far from it are outliers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import tables

FEWEST_WORDS = 50
#: Percentage of words in repeated 3-word windows above which a text is rejected.
MOST_REPEATED = 50
KEEP = 0.75
STEPS = 3
#: Documents that a language and source need for an estimate of their own; the rest of a language shares one.
FEWEST_DOCS = 200
#: Smallest standard deviation of each feature that counts: most texts have no symbols or repeats at all,
#: and a short text with one repeated line is nothing unusual.
FEATURES = {"word_length": 0.25, "symbols": 0.05, "repeats": 0.07, "dup_lines": 0.1}
#: Squared distance, in units of the bulk's variance, beyond which a document is an outlier.
FARTHEST = 60.0
#: Median of a squared distance of four normal variables.
MEDIAN_CHI2 = 3.3567

SPACES = r"[\x20\x09-\x0D]+"


def text_statistics() -> list[dict[str, Column]]:
    """Columns to add in steps: the words of ``text``, then counts over them."""
    stripped = F.btrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\f\r"))
    no_words = F.array().cast("array<string>")
    # each window's hash with its place in the low bits, sorted so that equal windows meet
    windows = "transform(sequence(0, n_words - 3), i -> (xxhash64(words[i], words[i + 1], words[i + 2]) & shiftleft(-1L, bits)) | i)"
    again = """filter(windows, (w, i) ->
        i > 0 AND shiftright(w, bits) = shiftright(windows[i - 1], bits)
        OR i < size(windows) - 1 AND shiftright(w, bits) = shiftright(windows[i + 1], bits))"""
    covered = "size(array_distinct(flatten(transform(again, w -> array(w & ~shiftleft(-1L, bits), (w & ~shiftleft(-1L, bits)) + 1, (w & ~shiftleft(-1L, bits)) + 2)))))"
    return [
        {
            "words": F.when(stripped == "", no_words).otherwise(F.split(stripped, SPACES)),
            "lines": F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
            "n_symbols": F.coalesce(F.regexp_count("text", F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long"),
        },
        {
            "n_words": F.size("words").cast("int"),
            "word_chars": F.char_length(F.array_join("words", "")).cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        },
        {"bits": F.expr("cast(ceil(log2(n_words + 2)) AS int)")},
        {"windows": F.expr(f"CASE WHEN n_words < 3 THEN cast(array() AS array<bigint>) ELSE sort_array({windows}) END")},
        {"again": F.expr(again)},
        {"n_repeat_words": F.expr(f"cast({covered} AS bigint)")},
    ]


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, row, lang, source and the text statistics of every document."""
    found = docs.select("doc_id", tables.row_key().alias("row"), "lang", "source", "text")
    for columns in text_statistics():
        found = found.withColumns(columns)
    found = found.withColumn("n_words", F.col("n_words").cast("long"))
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    names = ["doc_id", "row", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select(*names, failed.alias("base_failed"))


def _features(stats: DataFrame) -> DataFrame:
    """Ratios of the statistics to the number of words, small counts spread by a square root."""
    per_word = lambda c: F.sqrt(F.col(c) / F.col("n_words"))
    columns = {
        "word_length": F.col("word_chars") / F.col("n_words"),
        "symbols": per_word("n_symbols"),
        "repeats": per_word("n_repeat_words"),
        "dup_lines": per_word("n_dup_lines"),
    }
    own = F.count("*").alias("n_docs")
    groups = stats.groupBy("lang", "source").agg(own).withColumn("own", F.col("n_docs") >= FEWEST_DOCS)
    label = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("null"))
    key = F.concat_ws("\x1f", label("lang"), F.when(F.col("own"), label("source")))
    groups = groups.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), key.alias("bulk"))
    same = stats["lang"].eqNullSafe(groups["_lang"]) & stats["source"].eqNullSafe(groups["_source"])
    return stats.join(groups, same).select("row", "bulk", *[c.alias(n) for n, c in columns.items()])


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance, by forward substitution through the Cholesky factor."""
    parts: list[Column] = []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * parts[j]
        parts.append(rest / F.col(f"l{i}{i}"))
    return sum((p * p for p in parts[1:]), parts[0] * parts[0])


def _fit(rows: DataFrame, names: list[str]) -> DataFrame:
    """Mean, Cholesky factor of the covariance and its log determinant for each bulk and start."""
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    means = [F.avg(n).alias(f"m{i}") for i, n in enumerate(names)]
    covariances = [F.covar_pop(names[i], names[j]).alias(f"c{i}{j}") for i, j in pairs]
    fitted = rows.groupBy("bulk", "start").agg(*means, *covariances)
    for i, j in pairs:  # each entry needs those before it
        value = F.col(f"c{i}{j}") + (FEATURES[names[i]] ** 2 if i == j else 0.0)
        for k in range(j):
            value = value - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        fitted = fitted.withColumn(f"l{i}{j}", F.sqrt(value) if i == j else value / F.col(f"l{j}{j}"))
    spread = sum((F.log(f"l{i}{i}") for i in range(1, len(names))), F.log("l00"))
    return fitted.withColumn("spread", spread).drop(*[f"c{i}{j}" for i, j in pairs])


def bulk_estimates(features: DataFrame) -> DataFrame:
    """The minimum-covariance-determinant estimate of each bulk, with its median distance."""
    names = list(FEATURES)
    quartiles = [F.percentile_approx(n, [0.25, 0.5, 0.75]).alias(f"q_{n}") for n in names]
    rough = tables.save(features.groupBy("bulk").agg(*quartiles, *[F.avg(n).alias(f"a_{n}") for n in names]), "bulk-quartiles")
    wide = {n: (F.col(f"q_{n}")[2] - F.col(f"q_{n}")[0]) / 1.349 + FEATURES[n] for n in names}
    from_median = sum((F.abs(F.col(n) - F.col(f"q_{n}")[1]) / wide[n] for n in names), F.lit(0.0))
    from_mean = sum((F.abs(F.col(n) - F.col(f"a_{n}")) / wide[n] for n in names), F.lit(0.0))
    rows = features.join(rough, "bulk").select("bulk", *names, F.posexplode(F.array(from_median, from_mean)).alias("start", "far"))
    both = features.select("bulk", *names, F.explode(F.array(F.lit(0), F.lit(1))).alias("start"))
    for _ in range(STEPS):
        edge = rows.groupBy("bulk", "start").agg(F.percentile_approx("far", KEEP).alias("edge"))
        near = rows.join(tables.save(edge, "bulk-edges"), ["bulk", "start"]).filter("far <= edge")
        fitted = tables.save(_fit(near, names), "bulk-fits")
        rows = both.join(fitted, ["bulk", "start"]).select("bulk", "start", *names, _distance(names).alias("far"))
    middle = rows.groupBy("bulk", "start").agg(F.percentile_approx("far", 0.5).alias("middle"))
    every = [c for c in [*fitted.columns, "middle"] if c != "bulk"]
    best = fitted.join(middle, ["bulk", "start"]).groupBy("bulk").agg(F.min_by(F.struct(*every), F.struct("spread", "start")).alias("best"))
    return best.select("bulk", "best.*").drop("start", "spread")


def judge_quality(docs: DataFrame) -> DataFrame:
    """Text statistics and a verdict for every document.

    Reads ``doc_id``, ``text``, ``lang`` and ``source``; other columns are ignored.
    Returns one row per input row: doc_id, row (a key of id and text), n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (too few words
    or too many repeated ones), far (squared distance from the bulk of the language
    and source, null if base_failed) and kept.  Null lang or source are groups of
    their own.  A null or blank text has no words and fails.  Repeated rows are
    judged alike; an empty table gives an empty result.
    """
    stats = tables.save(with_statistics(docs), "text-statistics")
    features = tables.save(_features(stats.filter("NOT base_failed")), "text-features")
    scaled = _distance(list(FEATURES)) * F.least(F.lit(1.0), MEDIAN_CHI2 / F.greatest("middle", F.lit(1e-9)))
    far = features.join(bulk_estimates(features), "bulk").select("row", scaled.alias("far"))
    far = far.groupBy("row").agg(F.min("far").alias("far"))
    kept = ~F.col("base_failed") & F.coalesce(F.col("far") <= FARTHEST, F.lit(True))
    return stats.drop("lang", "source").join(far, "row", "left").withColumn("kept", kept)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and quality verdict of every document of the corpus."""
    return judge_quality(tables.read(spark, folder, "documents")).drop("row", "far")
