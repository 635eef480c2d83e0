"""Benchmark hits against plain Python over word lists."""

import hashlib
import random
import re

import pytest

from basketry.llm import decontamination
from basketry.llm.decontamination import benchmark_hits, remove_benchmark_documents, remove_benchmark_spans

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def word_list(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(texts, items):
    out = []
    for text in texts:
        words, hit, found = word_list(text), set(), set()
        for item, its_text in items:
            its = word_list(its_text)
            length = min(10, len(its))
            wanted = {tuple(its[i : i + length]) for i in range(len(its) - length + 1)} if its else set()
            for i in range(len(words) - length + 1):
                if tuple(words[i : i + length]) in wanted:
                    hit |= set(range(i, i + length))
                    found.add(str(item))
        out.append((len(words), len(hit), ",".join(sorted(found))))
    return out


def made_up():
    rng = random.Random(2)
    prose = lambda n: " ".join(rng.choice(["Éa", "bc-d", "e.", "F", "42", "ghi"]) for _ in range(n))
    items = [(i, prose(n)) for i, n in enumerate([0, 7, 8, 9, 10, 12, 30, 30, 50])] + [(20, None), (8, "one of its own kind")]
    texts = [None, "", "...", "x" * 70_000 + " y"]
    for _ in range(60):
        parts = [prose(rng.randint(0, 40)), (rng.choice(items)[1] or "").upper().replace("É", "É"), prose(5)]
        texts.append("\n".join(parts))
    return texts, items


@pytest.mark.parametrize("set_bytes", [1 << 25, 100])
def test_matches_brute_force(documents, monkeypatch, set_bytes):
    monkeypatch.setattr(decontamination, "SET_BYTES", set_bytes)
    texts, items = made_up()
    found = benchmark_hits(documents(list(enumerate(texts))), documents(items, "item_id long, text string"))
    got = sorted(found.select("doc.doc_id", "found").collect())
    assert [(r[1]["n_words"], len(r[1]["hits"]), ",".join(r[1]["items"])) for r in got] == brute_force(texts, items)


def test_removal_keeps_the_rest(documents):
    item = "one two three four five six seven eight nine ten eleven"
    rows = [(1, "Before. One, two three four five six seven eight nine ten! after", "a", 3), (2, "clean", None, 4), (3, None, "b", 5)]
    docs = documents(rows, "doc_id long, text string, found string, doc int")
    items = documents([("i", item)], "item_id string, text string")
    assert sorted(remove_benchmark_documents(docs, items).collect()) == [tuple(rows[1]), tuple(rows[2])]
    spans = remove_benchmark_spans(docs, items)
    assert spans.columns == docs.columns
    assert sorted(r["text"] or "" for r in spans.collect()) == ["", "Before. ! after", "clean"]
    assert remove_benchmark_documents(docs, items.limit(0)).count() == 3
    assert remove_benchmark_documents(docs.limit(0), items).count() == 0


def test_digest(spark, documents, tmp_path):
    documents([(5, "just a few words")]).write.parquet(f"{tmp_path}/documents.parquet")
    documents([(10, "a few"), (9, "FEW words")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    row = decontamination.contamination_report(spark, str(tmp_path)).first()
    assert tuple(row) == (5, 4, 3, 2, hashlib.sha256(b"10,9").hexdigest(), True)
