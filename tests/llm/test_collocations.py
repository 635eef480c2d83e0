"""Phrases against plain counting of every run of words."""

import random
import re
from collections import Counter

import pytest

from basketry.llm import collocations
from basketry.llm.collocations import collocations as find_phrases


def brute_force(rows, least, most):
    counts, sizes = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    frequent = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    dropped = set()
    for (lang, longer), f in frequent.items():
        for k in range(2, len(longer)):
            for i in range(len(longer) - k + 1):
                if 100 * f >= 80 * counts[lang, longer[i : i + k]]:
                    dropped.add((lang, longer[i : i + k]))
    out = []
    for lang in sizes:
        scored = []
        for (its, phrase), a in frequent.items():
            if its == lang and (its, phrase) not in dropped:
                cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
                score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
                scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, sizes[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


def made_up():
    """Texts of few words with odd spacing and marks, invented for the test."""
    rng = random.Random(6)
    words = ["the", "of", "Él", "a\x01b", "x-y", "New York", "new york city", "in the middle of", "\x02", "'s", "中文"]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", " - ", "\x0b"]
    rows = [("".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(0, 60))), rng.choice(["en", "fr", None, "und"])) for _ in range(120)]
    return [*rows, (None, "en"), ("", None), ("...", "xx"), ("a a a a a a a a a a", "en"), *[rows[0]] * 5]


@pytest.mark.parametrize("least, most, block", [(3, 1000, 1 << 20), (8, 10, 200)])
def test_matches_brute_force(documents, monkeypatch, least, most, block):
    monkeypatch.setattr(collocations, "BLOCK", block)
    rows = made_up()
    docs = documents(rows, "text string, lang string").repartition(3)
    found = [tuple(r) for r in find_phrases(docs, least, most).collect()]
    assert len(found) > 20
    assert sorted(found) == brute_force(rows, least, most)


def test_empty_table(documents):
    docs = documents([], "text string, lang string, count long, phrase string")
    assert find_phrases(docs).count() == 0
