"""Ranked search against plain scoring of every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from basketry.llm import lexical_search
from basketry.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    spoken = [(key, Counter(terms(text))) for key, text in docs]
    spoken = [(key, found) for key, found in spoken if found]
    total, frequency = sum(found.total() for _, found in spoken), Counter(t for _, found in spoken for t in found)
    out = []
    for item, text in items:
        scored = []
        for key, found in spoken:
            m = 25 + 75 * found.total() * len(spoken) // total
            score = 0
            for t in terms(text):
                weight = math.floor(1000 * math.log((2 * len(spoken) + 2) / (2 * frequency[t] + 1)))
                score += weight * (1_000_000_000 * found[t] // (1000 * found[t] + 8 * m))
            if score > 0:
                scored.append((-score, key is None, key or 0, key))
        out += [(item, rank, key, -score) for rank, (score, _, _, key) in enumerate(sorted(scored)[:10], 1)]
    return out


def made_up():
    """Texts over a few frequent and many rare words, with copies, invented for the test."""
    rng = random.Random(4)
    word = lambda: rng.choice(["the", "Of", "é", "a1"]) if rng.random() < 0.6 else f"w{int(rng.paretovariate(0.5)) % 300}"
    prose = lambda n: rng.choice([" ", ", ", "-"]).join(word() for _ in range(n))
    docs = [(i, prose(int(rng.paretovariate(0.6)) % 400)) for i in range(300)]
    docs += [(1000 - i, docs[7][1]) for i in range(30)] + [(400, None), (401, ""), (402, "?!"), (None, docs[7][1]), (3, docs[9][1]), (3, docs[9][1])]
    items = [(i, prose(rng.randint(1, 40))) for i in range(20)] + [(30, docs[7][1]), (31, None), (32, "..."), (33, "unheard of words"), (34, "zzz")]
    return docs, items


@pytest.mark.parametrize("small", [False, True])
def test_matches_brute_force(documents, monkeypatch, small):
    if small:
        for name, value in [("BUCKET", 4), ("ENTRIES", 500), ("BLOCK", 300), ("QUERY_BYTES", 3000)]:
            monkeypatch.setattr(lexical_search, name, value)
    docs, items = made_up()
    found = search_documents(documents(docs).repartition(3), documents(items, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in found.collect()) == brute_force(docs, items)


def test_odd_tables(documents):
    docs = documents([(1, "some words", 5), (2, None, 6)], "n long, text string, key int")
    items = documents([("x", "words", "q"), ("x", "words", "r"), (None, "some", "s")], "item_id string, text string, query string")
    found = search_documents(docs, items, doc_key="n")
    assert sorted((r["item_id"] or "", r["rank"], r["n"]) for r in found.collect()) == [("", 1, 1), ("x", 1, 1)]
    assert search_documents(docs, items.limit(0), doc_key="n").count() == 0
    assert search_documents(docs.limit(0), items, doc_key="n").count() == 0
    assert search_documents(docs, items.filter("item_id = '-'"), doc_key="n").columns == ["item_id", "rank", "n", "score"]
