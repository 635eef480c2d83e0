"""Source targets against a step-by-step computation, and balance of the drawn mix."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from basketry.llm import source_mix
from basketry.llm.source_mix import flight, mix_sources, mixed_documents


def plain_targets(sizes):
    """Share out by weight; give what exceeds a cap to the others, again and again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, left, still = {}, 1.5 * sum(sizes.values()), set(names)
    while still:
        level = left / sum(weight[s] for s in still)
        full = {s for s in still if level * weight[s] > 2 * sizes[s]}
        for s in full or still:
            target[s] = 2.0 * sizes[s] if full else level * weight[s]
        left -= sum(2 * sizes[s] for s in full)
        still = still - full if full else set()
    return target


def made_up_rows(n=6000):
    rng = random.Random(4)
    sources = ["b", "a", "é", None, "Z", "tiny", "hot", "hot", "hot"]
    rows = [(i, "w " * min(2000, int(rng.paretovariate(1.1) * 8)), rng.choice(sources)) for i in range(n)]
    return rows + [(n, None, "a"), (n + 1, "", "empty"), (n + 2, None, None)]


@pytest.mark.parametrize("block", [4096, 64])
def test_targets_and_balance(documents, monkeypatch, block):
    monkeypatch.setattr(source_mix, "BLOCK", block)
    rows = made_up_rows()
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    docs = documents(rows, "doc_id long, text string, source string")
    got = mix_sources(docs).collect()
    assert sorted(r["doc_id"] for r in got) == [r[0] for r in rows]
    want, taken = plain_targets(sizes), defaultdict(int)
    for r in got:
        assert r["target"] == pytest.approx(want[r["source"]])
        assert r["source_size"] == sizes[r["source"]] and r["copies"] in (0, 1, 2)
        taken[r["source"]] += r["copies"] * r["size"]
    assert all(abs(taken[s] - want[s]) <= max(4000, 0.02 * want[s]) for s in sizes)
    again = {r["doc_id"]: r["copies"] for r in mix_sources(docs.repartition(7)).collect()}
    assert again == {r["doc_id"]: r["copies"] for r in got}


def test_flight_keeps_sums_and_chances():
    rng = np.random.default_rng(1)
    chance, size = rng.uniform(0, 1, 400), rng.integers(1, 500, 400)
    drawn = [flight(chance, size, rng) for _ in range(400)]
    for d in drawn:
        assert ((d > 0) & (d < 1)).sum() <= 2
        assert d.sum() == pytest.approx(chance.sum()) and d @ size == pytest.approx(chance @ size)
    assert np.abs(np.mean(drawn, 0) - chance).max() < 0.13


def test_mixed_documents_repeats_rows(documents):
    rows = [(i, f"words {i} " * 5, f"s{i % 3}", i) for i in range(300)]
    docs = documents(rows, "doc_id long, text string, source string, copies int")
    copies = {r["doc_id"]: r["copies"] for r in mix_sources(docs).collect()}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r["doc_id"] for r in mixed.collect()) == Counter({k: v for k, v in copies.items() if v})
    assert mixed_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("run", [10_000, 7])
def test_repeated_rows_share_their_draws(documents, monkeypatch, run):
    monkeypatch.setattr(source_mix, "RUN", run)
    rows = [(1, "w " * 100, "a")] * 1000 + [(2 + i, "w " * 50, "b") for i in range(500)]
    docs = documents(rows, "doc_id long, text string, source string")
    got = mix_sources(docs).collect()
    want, taken = plain_targets({"a": 100_000, "b": 25_000}), defaultdict(int)
    for r in got:
        taken[r["source"]] += r["copies"] * r["size"]
    assert len(got) == len(rows) and {r["copies"] for r in got} <= {0, 1, 2}
    mixed = Counter(r["source"] for r in mixed_documents(docs).collect())
    for source, size in (("a", 100), ("b", 50)):
        assert abs(taken[source] - want[source]) <= 2 * size and mixed[source] * size == taken[source]
