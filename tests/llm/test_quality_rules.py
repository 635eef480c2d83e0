"""Text statistics against plain Python; outliers against a clean bulk."""

import random
import re
from collections import Counter

from basketry.llm.quality_rules import judge_quality, with_statistics

COLUMNS = "doc_id long, text string, lang string, source string"


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_statistics_match_plain_python(documents):
    rng = random.Random(6)
    texts = [None, "", " \t ", "a", "a b", "a b c", "a b c a b c", "x\n\nx\nx ", "é ü |x|\x1fy\x0bz", "a " * 30_000]
    texts += [rng.choice(["", "\n "]) + "".join(rng.choice(["ab", "c", "é", "#"]) + rng.choice(" \n\t ") for _ in range(rng.randint(0, 90))) for _ in range(150)]
    rows = [(i, t, None, "s") for i, t in enumerate(texts)]
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    for row in with_statistics(documents(rows, COLUMNS)).select("doc_id", *names).collect():
        want = plain(texts[row[0]])
        assert tuple(row)[1:] == (*want, want[0] < 50 or 100 * want[4] > 50 * want[0]), texts[row[0]]


def test_outliers_go_and_the_bulk_stays(documents):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9)))
    prose = lambda: " ".join(word() for _ in range(rng.randint(60, 400)))
    rows = [(i, prose(), ["en", None][i % 2], ["a", "b", "c", None][i % 4]) for i in range(900)]
    marked = [(1000 + i, " ".join(word() + "###" for _ in range(100)), "en", "a") for i in range(60)]
    glued = [(2000 + i, " ".join(word() * 9 for _ in range(100)), "en", "c") for i in range(20)]
    phrase = " ".join(word() for _ in range(11))
    again = [(3000 + i, " ".join([*(word() for _ in range(56)), *[phrase] * 4]), None, "b") for i in range(20)]  # 44% repeated words
    kept = {r["doc_id"]: r["kept"] for r in judge_quality(documents(rows + marked + glued + again, COLUMNS)).collect()}
    assert sum(not kept[r[0]] for r in rows) == 0
    assert not any(kept[r[0]] for r in marked + glued + again)


def test_odd_tables(documents):
    assert judge_quality(documents([], COLUMNS)).count() == 0
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(1, text, "en", "a", 1), (1, text, "en", "a", 1), (None, text, None, None, 2), (4, None, "en", None, 3)]
    out = judge_quality(documents(rows, COLUMNS + ", far int")).collect()
    assert sorted(str((r["doc_id"], r["kept"])) for r in out) == ["(1, True)", "(1, True)", "(4, False)", "(None, True)"]
