"""The sharded word-pair model against a plain dictionary version."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import perplexity
from basketry.llm.perplexity import discounts, judge_perplexity, perplexities
from basketry.llm.toxic_wording import PASSAGE, telling_words, worst_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(texts, trains):
    """log sums by the textbook formula, words as they are."""
    split = [["", *WORD.findall(t or "")] for t in texts]
    pairs = Counter(p for words, t in zip(split, trains) if t for p in zip(words, words[1:]))
    counts = lambda values: [sum(v == k for v in values) for k in (1, 2, 3, 4)]
    cut = discounts(np.array(counts(pairs.values())))
    first, kinds, ends = Counter(), defaultdict(Counter), Counter()
    for (a, b), n in pairs.items():
        first[a] += n
        kinds[a][min(n, 3)] += 1
        ends[b] += 1
    end_cut = discounts(np.array(counts(ends.values())))
    left = sum(end_cut[min(n, 3)] for n in ends.values())
    out = []
    for words in split:
        total = 0.0
        for a, b in zip(words, words[1:]):
            alone = (ends[b] - end_cut[min(ends[b], 3)] + left / perplexity.CLASSES) / sum(ends.values())
            back = sum(cut[k] * n for k, n in kinds[a].items()) / first[a] if first[a] else 1.0
            n = pairs[a, b]
            total += math.log(max(n - cut[min(n, 3)], 0) / max(first[a], 1) + back * alone)
        out.append((total, len(words) - 1))
    return out


@pytest.mark.parametrize("shard_bytes", [8 << 20, 8])
def test_matches_the_formula(documents, monkeypatch, shard_bytes):
    monkeypatch.setattr(perplexity, "SHARD_BYTES", shard_bytes)
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)]
    texts = [" ".join(vocabulary[int(60 * rng.random() ** 3)] for _ in range(rng.randint(1, 60))) for _ in range(120)]
    texts += [None, "", "entirely new words"]
    trains = [i % 3 == 0 for i in range(len(texts))]
    df = documents(list(zip(range(len(texts)), texts, trains)), "row long, text string, trains boolean").repartition(4)
    got = {r["row"]: r for r in perplexities(df).collect()}
    for i, (total, n) in enumerate(plain(texts, trains)):
        assert got[i]["n_words"] == n
        assert got[i]["log_sum"] == pytest.approx(total, rel=1e-3, abs=1e-3)


def test_strange_text_goes_and_trusted_stays(documents):
    rng = random.Random(4)
    chains = {a: [f"w{rng.randrange(80)}" for _ in range(4)] for a in [f"w{i}" for i in range(80)]}

    def prose(n):
        words = ["w0"]
        while len(words) < n:
            words.append(rng.choice(chains[words[-1]]))
        return " ".join(words)

    good = [(i, prose(rng.randint(60, 200)), ["en", None][i % 2]) for i in range(400)]
    odd = [(1000 + i, " ".join(f"x{rng.random()}" for _ in range(80)), "en") for i in range(20)]
    rows = [*good, *odd, (2000, None, "en"), (2001, prose(50), "fr"), (None, prose(90), "en")]
    docs = documents([(*r, 1.0) for r in rows], "doc_id long, text string, lang string, perplexity double")
    out = {r["doc_id"]: r for r in judge_perplexity(docs, docs.filter("doc_id < 250")).collect()}
    assert len(out) == len(rows)
    assert sum(out[r[0]]["kept"] for r in good) >= 0.95 * len(good)
    assert not any(out[r[0]]["kept"] for r in odd) and not out[2000]["kept"]
    assert out[2001]["kept"] and out[2001]["threshold"] is None


def test_empty_tables(documents):
    docs = documents([(1, "some words", "en")], "doc_id long, text string, lang string")
    assert judge_perplexity(docs.limit(0), docs).count() == 0
    assert [r["kept"] for r in judge_perplexity(docs, docs.limit(0)).collect()] == [True]


def test_held_out_toxic_texts_go_and_clean_ones_stay(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    known, unseen = labels.filter("crc32(string(doc_id)) % 4 > 0"), labels.filter("crc32(string(doc_id)) % 4 = 0")
    judged = judge_perplexity(docs, known.filter("quality = 1 AND toxic = 0"), known.filter("toxic = 1"))
    shares = judged.join(unseen, "doc_id").groupBy("toxic", "quality").agg(F.avg(F.col("kept").cast("int")).alias("share"))
    kept = {(r["toxic"], r["quality"]): r["share"] for r in shares.collect()}
    # about 50 held-out texts set the thresholds of three of the four languages
    assert kept[0, 1] >= 0.95 and kept[1, 1] <= 0.05


def test_worst_passage_matches_plain_sums(documents):
    rng = random.Random(5)
    common = [f"w{i}" for i in range(30)]
    # made-up stand-ins for insults
    bad = ["blarg", "snorf"]
    text = lambda extra: " ".join(rng.choice(common + extra) for _ in range(rng.randint(1, 200)))
    toxic = documents([(i, text(bad * 3)) for i in range(60)] + [(99, None), (98, "")])
    trusted = documents([(i, text([])) for i in range(200)] + [(99, None)])
    names, evidence = telling_words(toxic, trusted)
    assert len(names) == 2 and (evidence > 1).all()
    texts = [text(bad) for _ in range(50)] + [None, "", "Blarg", "all clean"]
    got = {r["doc_id"]: r["insult"] for r in worst_passages(documents(list(enumerate(texts))), (names, np.ones(2))).collect()}
    for i, t in enumerate(texts):
        hits = [w in bad for w in WORD.findall((t or "").lower())]
        assert got[i] == max((sum(hits[k : k + PASSAGE]) for k in range(len(hits))), default=0)
