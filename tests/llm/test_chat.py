"""Chat examples: an exact round trip, and what is trained on. All turns are made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gridlens.llm import chat

TURNS = "conv_id long, turn long, role string, text string, example int, chars string"


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(4)
    texts = ["", "hello", None, "<|end|>", "<\\|end|> <|", "<<|message|>|>", "\\", "a\\|<", "<\\\\|start|>", "$1 \\1 é\n😀", "\\### Assistant: </turn> ok", "word " * 5000]
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "system", "a<|end|>b", None]), rng.choice(texts), 0, "x") for c in range(60) for t in range(rng.randint(1, 9))]
    rng.shuffle(rows)
    return [*rows, rows[0], (7, None, "user", "no number", 0, ""), (None, 1, "assistant", "no id", 0, ""), (None, 2, "user", "no id", 0, "")]


def conversations(turns):
    out = defaultdict(list)
    for conv, turn, role, text, *_ in turns:
        out[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [t[2:] for t in sorted(rows)] for conv, rows in out.items()}


def test_round_trip(spark, turns):
    examples = chat.training_examples(spark.createDataFrame(turns, TURNS).repartition(3)).cache()
    found = {r["conv_id"]: r for r in chat.conversations_of(examples).collect()}
    expected = conversations(turns)
    assert {c: [tuple(t) for t in r["turns"]] for c, r in found.items()} == expected
    for conv, said in expected.items():
        replies = [text for role, text in said if role == "assistant"]
        assert found[conv]["replies"] == replies + [""] * (said[-1][0] != "assistant")


def test_every_reply_has_all_turns_before_it(spark, turns):
    examples = chat.training_examples(spark.createDataFrame(turns, TURNS))
    rows = examples.select("*", chat.turns_of(F.col("text")).alias("said"), chat.trained_text(examples).alias("trained")).collect()
    expected = conversations(turns)
    by_conversation = defaultdict(dict)
    for r in rows:
        by_conversation[r["conv_id"]][r["example"]] = r
    for conv, said in expected.items():
        ends = [i for i, (role, _) in enumerate(said) if role == "assistant" or i == len(said) - 1]
        assert sorted(by_conversation[conv]) == list(range(1, len(ends) + 1))
        for example, end in enumerate(ends, 1):
            row = by_conversation[conv][example]
            assert [tuple(t) for t in row["said"]] == said[:end + 1]
            assert row["trained"] == (said[end][1] if said[end][0] == "assistant" else "")
            assert row["text"].count(chat.END) == end + 1


def test_no_conversations(spark):
    examples = chat.training_examples(spark.createDataFrame([], TURNS))
    assert examples.count() == chat.conversations_of(examples).count() == 0
