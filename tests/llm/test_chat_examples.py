"""Chat examples: exact round trip, masks and context. All turns here are made up for the test."""

import hashlib
import random

from basketry.llm.chat_examples import example_digests, prefix_examples, read_turns

COLUMNS = "conv_id long, turn long, role string, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def made_up_turns():
    rng = random.Random(12)
    pieces = ["<|im_end|>", "<|im_start|>assistant ok", "<\\|", "<\\\\|x", "<", "|", "\\", "\n", "é", " hi ", "$1", "<|im_break|>"]
    rows = []
    for conv in range(120):
        for turn in range(rng.randint(1, 9)):
            text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 8)))
            rows.append((conv, turn, rng.choice(["user", "assistant", "assistant", "system", None, "odd\nrole<|"]), rng.choice([text, text, None])))
    return rows + [(500, t, ["user", "assistant"][t % 2], f"turn {t}") for t in range(300)] + [(None, None, None, None)]


def test_round_trip(spark):
    rows = made_up_turns()
    got = {r["conv_id"]: r for r in example_digests(spark.createDataFrame(rows, COLUMNS).repartition(5)).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv, r in got.items():
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert r["n_turns"] == len(turns)
        assert r["turns_sha256"] == digest("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(loss), digest(loss))


def test_context_and_mask(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "b<|"), (1, 2, "user", "c"), (1, 3, "assistant", "é"), (1, 4, "user", "end")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], COLUMNS + ", example string")
    out = prefix_examples(docs)
    got = out.orderBy("example").collect()
    assert [r["text"][r["loss_start"] : r["loss_end"]] for r in got[:2]] == ["b<\\|", "é"]
    assert got[2]["loss_start"] is None and [r["whole"] for r in got] == [False, False, True]
    turns = out.orderBy("example").select(read_turns(out["text"]).alias("t")).collect()
    assert [[tuple(t) for t in r["t"]] for r in turns] == [[r[2:] for r in rows[:n]] for n in (2, 4, 5)]


def test_empty_table(spark):
    assert example_digests(spark.createDataFrame([], COLUMNS)).count() == 0
