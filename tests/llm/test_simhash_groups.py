"""SimHash groups against plain Python over all pairs."""

import random
import re

import pytest
import xxhash

from basketry.llm import components, simhash_groups
from basketry.llm.components import component_labels
from basketry.llm.simhash_groups import near_duplicate_groups, near_links


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, radius):
    parent = list(range(len(values)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(values):
        for j in range(i):
            if bin(a ^ values[j]).count("1") <= radius:
                low, high = sorted((top(i), top(j)))
                parent[high] = low
    return [top(i) for i in range(len(values))]


def test_matches_all_pairs(documents):
    rng = random.Random(5)
    prose = lambda n: [rng.choice("Ab cé déf ghi jkl Mno pq rst uvw xyz".split()) + str(rng.randint(0, 30)) for _ in range(n)]
    texts = [None, "", " \n\t", "One", "one", "ONE two", "É x y"] + [" ".join(prose(rng.randint(1, 80))) for _ in range(60)]
    for base in [prose(300) for _ in range(8)]:
        for _ in range(6):
            base[rng.randrange(300)] = "changed"
            texts.append("\n ".join(base))
    got = near_duplicate_groups(documents(list(enumerate(texts))), 3, 3).orderBy("doc_id").collect()
    prints = [plain_fingerprint(t) for t in texts]
    assert [r["print"] % 2**64 for r in got] == prints
    assert [r["component_id"] for r in got] == plain_components(prints, 3)


@pytest.mark.parametrize("bucket", [4096, 8])
def test_no_pair_is_missed(spark, monkeypatch, bucket):
    monkeypatch.setattr(simhash_groups, "BUCKET", bucket)
    rng = random.Random(11)
    values = {rng.getrandbits(64) for _ in range(40)}
    for centre in list(values)[:12]:
        for _ in range(30):
            for b in rng.sample(range(64), rng.randint(1, 4)):
                centre ^= 1 << b
            values.add(centre)
    values = sorted(values)
    signed = [(v - 2**64 if v >= 2**63 else v,) for v in values]
    links = component_labels(near_links(spark.createDataFrame(signed, "print long"), 3)).collect()
    label = {r["node"] % 2**64: r["component"] for r in links}
    want = plain_components(values, 3)
    groups = {}
    for v, c in zip(values, want):
        groups.setdefault(c, set()).add(label.get(v, ("alone", v)))
    assert all(len(g) == 1 for g in groups.values())
    assert len({next(iter(g)) for g in groups.values()}) == len(groups)


def test_odd_tables(documents):
    assert near_duplicate_groups(documents([]), 3, 3).count() == 0
    rows = [(7, "same words here", 1), (7, "same words here", 1), (None, "same words here", 2), (None, "alone", 3)]
    out = near_duplicate_groups(documents(rows, "doc_id long, text string, print int"), 3, 3).collect()
    assert sorted((str(r["component_id"]) for r in out)) == ["7", "7", "7", "None"]


@pytest.mark.parametrize("pairs_at_once", [1_000_000, 40])
def test_long_chain(spark, monkeypatch, pairs_at_once):
    monkeypatch.setattr(components, "PAIRS", pairs_at_once)
    pairs = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 500), (900, 901)], "x long, y long")
    labels = {r["node"]: r["component"] for r in component_labels(pairs).collect()}
    assert labels == {**dict.fromkeys(range(201), 0), 900: 900, 901: 900}
