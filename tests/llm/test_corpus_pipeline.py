"""The whole pipeline on a small corpus with cases planted in it."""

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline


def test_planted_cases(spark, tmp_path):
    rng = random.Random(21)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    clean = [(i, prose(rng.randint(80, 300)), "en", f"s{i % 3}") for i in range(300)]
    copies = [(1000 + i, clean[i][1], "en", "s0") for i in range(20)]
    items, passage = [prose(30) for _ in range(3)], prose(60)
    leaked = [(2000 + i, f"{prose(90)} {item} {prose(40)}", "en", "s1") for i, item in enumerate(items)]
    sharing = [(3000 + i, f"{prose(100)} {passage} {prose(70)}", "en", "s2") for i in range(5)]
    short = [(4000 + i, prose(20), "en", "s1") for i in range(5)]
    odd = [(5000, None, None, None), (5001, "", "en", None)]
    repeated = [*clean[20:30], *clean[20:30], *((i, text.capitalize(), "en", "s0") for i, text, _, _ in clean[30:40])]
    nameless = [(None, t, "en", "s1") for text in (prose(150) for _ in range(5)) for t in (text, text, text.capitalize())]
    planted = clean + copies + repeated + nameless + leaked + sharing + short + odd
    docs = spark.createDataFrame(planted, "doc_id long, text string, lang string, source string")
    docs.withColumn("n_chars", F.char_length("text").cast("long")).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.tables.save(stage(spark, kept, str(tmp_path)), "stage")
        assert kept.columns == docs.columns + ["n_chars"]
    rows = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert {r[0] for r in clean} <= set(rows)
    assert all(rows[r[0]].lower() == r[1] for r in clean)
    times = Counter(r["text"].lower() for r in kept.collect())
    assert all(times[r[1].lower()] == 1 for r in clean + repeated + nameless)
    assert sorted(set(rows) & {r[0] for r in copies + leaked + short + odd}) == []
    assert all(r[0] in rows and passage not in rows[r[0]] for r in sharing)

    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert set(docs.columns) <= set(mixed.columns)
    assert {r["doc_id"] for r in mixed.select("doc_id").collect()} <= set(rows)
