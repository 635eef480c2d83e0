"""Token ids and decoded texts against the tokenizers library."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from basketry.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture
def vocabulary():
    with open(PATH, encoding="utf-8") as file:
        return bpe.Vocabulary(file.read())


def made_up():
    """Texts of words, marks, control characters and special tokens, invented for the test."""
    rng = random.Random(1)
    parts = ["a", "e", "the", " ", "  ", "\n", "\t", "'s", "'", "1", "23", "é", "中文", "՘", "🙂", "<|endoftext|>", "<|endof",
             "!", "...", "\x00", "\x85", " ", "A", "　", "\x1c", "aaaa", "‍", "\r\n", "�"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(500)]
    return [*texts, "", "a" * 1000, " " * 300, "ab c1. " * 3000]


@pytest.mark.parametrize("small", [False, True])
def test_matches_the_library(monkeypatch, library, vocabulary, small):
    if small:  # cut texts, flush and forget words all the time
        for name, value in [("BLOCK", 7), ("MOST_WAITING", 50), ("MOST_WORDS", 40), ("LEAVES", 64)]:
            monkeypatch.setattr(bpe, name, value)
    texts = made_up()
    ids, counts = vocabulary.encode(texts)
    for text, own in zip(texts, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
        wanted = library.encode(text, add_special_tokens=False).ids
        assert own.tolist() == wanted
        assert vocabulary.decode(own).decode(errors="replace") == library.decode(wanted, skip_special_tokens=False) == text


def test_decodes_any_ids(library, vocabulary):
    rng = random.Random(2)
    for _ in range(300):
        ids = [rng.randrange(50257) for _ in range(rng.randint(0, 8))]
        assert vocabulary.decode(np.array(ids, int)).decode(errors="replace") == library.decode(ids, skip_special_tokens=False)


def test_documents(documents, vocabulary):
    docs = documents([(1, "a text", "x"), (2, None, None), (None, "", "y"), (1, "a text", "x")], "doc_id long, text string, ids string")
    coded = bpe.encode_documents(docs, vocabulary)
    got = [(r["doc"]["doc_id"], r["doc"]["ids"], len(r["ids"]), r["text"]) for r in bpe.decode_documents(coded, vocabulary).collect()]
    assert sorted(got, key=str) == sorted([(1, "x", 2, "a text"), (2, None, 0, ""), (None, "y", 0, ""), (1, "x", 2, "a text")], key=str)
    assert bpe.decode_documents(bpe.encode_documents(docs.limit(0), vocabulary), vocabulary).count() == 0


def test_report(spark, documents, library, tmp_path):
    text = "Über 12 apples <|endoftext|>"
    documents([(5, text)]).write.parquet(f"{tmp_path}/documents.parquet")
    ids = library.encode(text, add_special_tokens=False).ids
    digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), text)]
    assert tuple(bpe.token_report(spark, str(tmp_path)).first()) == (5, len(ids), *digests)
