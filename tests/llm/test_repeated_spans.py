"""Repeated-span removal against a brute-force scan of every 200-byte string."""

import hashlib
import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from basketry.llm import repeated_spans
from basketry.llm.repeated_spans import LENGTH, cut_documents, remove_repeated_spans


def brute_force(texts):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - LENGTH + 1):
            if seen[t[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        kept = bytes(b for b, g in zip(t, gone) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((len(t), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def made_up_texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passages = [prose(k) for k in (30, 38, 45, 60, 90)]
    line = prose(20)[:90]
    texts = [prose(rng.randint(0, 400)) for _ in range(30)]
    for k in range(60):
        parts = [prose(rng.randint(0, 60)), rng.choice(passages), prose(rng.randint(0, 60)), line]
        rng.shuffle(parts)
        texts.append(" ".join(parts)[: rng.randint(100, 3000)])
    copy = texts[5]
    edited = copy[:700] + "X" + copy[701:]
    return texts + [copy, copy, edited, None, "", "short", "a" * 199, "b" * 200, "c" * 201, "de" * 400, "f" * 90_000, None]


@pytest.mark.parametrize("together", [10_000, 3])
def test_matches_brute_force(documents, monkeypatch, together):
    monkeypatch.setattr(repeated_spans, "TOGETHER", together)
    texts = made_up_texts()
    got = remove_repeated_spans(documents(list(enumerate(texts))).repartition(5)).orderBy("doc").collect()
    assert [r["doc"]["doc_id"] for r in got] == list(range(len(texts)))
    want = brute_force([t if t is None or len(t) < 50_000 else "f" * 600 for t in texts])
    for row, expected, text in zip(got, want, texts):
        if text and len(text) >= 50_000:
            assert (row["n_removed"], row["n_spans"]) == (len(text), 1)
        else:
            assert (row["n_bytes"], row["n_removed"], row["n_spans"], row["kept_sha256"]) == expected, text


def test_odd_tables(documents):
    assert remove_repeated_spans(documents([])).count() == 0
    text = "".join(chr(97 + i * i % 23) for i in range(300))
    rows = [(1, text, "x", 5), (1, text, "x", 5), (None, "other", None, None)]
    out = remove_repeated_spans(documents(rows, "doc_id long, text string, row string, key int"))
    assert sorted((r["n_removed"] for r in out.collect())) == [0, 300, 300]


def test_cut_documents_keep_their_columns(documents):
    rng = random.Random(1)
    shared = "".join(rng.choice("abcdé ") for _ in range(260))
    rows = [(1, f"first {shared} one", "x", 0), (2, f"second {shared}", None, 0), (3, shared, "z", 0), (4, None, "n", 7), (5, "short", "s", 5)]
    docs = documents(rows, "doc_id long, text string, doc string, n_chars long")
    out = cut_documents(docs)
    assert out.columns == docs.columns
    got = {r["doc_id"]: r for r in out.collect()}
    assert sorted(got) == [1, 2, 4, 5]
    assert got[1]["text"].split() == ["first", "one"] and got[2]["text"].strip() == "second"
    assert got[1]["n_chars"] == len(got[1]["text"]) and got[5]["doc"] == "s"


def test_memory_of_a_comparison_does_not_follow_the_partition():
    def piece(gram, k):  # made-up bytes: the two rows of a gram share 210 of them
        return bytes([k]) * 61 + random.Random(gram).randbytes(210) + bytes([k]) * 70

    def batches(grams):
        for g in range(0, grams, 50):
            rows = [(gram, 2 * gram + k, 5, piece(gram, k)) for gram in range(g, g + 50) for k in (0, 1)]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, ["gram", "row", "first", "piece"])

    peaks = []
    for grams in (1_500, 6_000):
        tracemalloc.start()
        found = 0
        for batch in repeated_spans._compare_pieces(batches(grams)):
            found += batch.num_rows
            assert set(batch["first"].to_pylist()) == {66} and set(batch["more"].to_pylist()) == {10}
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert found == 2 * grams
    assert peaks[1] < 1.5 * peaks[0]
