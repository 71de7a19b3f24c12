"""Small corpora for the text operators, built by the tests themselves."""

from __future__ import annotations

import os
import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, body string, size string"


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def rows():
    """Made-up texts: copies, shared lines, blanks of all kinds, empty and null ones, a very long one, a repeated row."""
    rng = random.Random(5)
    words = ["tea", "river", "the", "of", "and", "Löwe", "été", "stone", "it's", "42", "#", "x<|endoftext|>y"]
    line = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [line(8) for _ in range(4)]
    texts = [None, "", " ", "\n\n", "a", "one two", "\x0b\x0c tab\tand\x1cfs\x85nel", "A b c a B c a b c", "é" * 19, "É" * 20 + "\n" + "é" * 20]
    texts += ["\n".join([line(rng.randint(1, 30)), rng.choice(shared), "  " + rng.choice(shared).upper() + "\t", line(5)]) for _ in range(60)]
    texts += [texts[20]] * 5 + [texts[30] + " more"] * 3 + [line(30_000)]
    docs = [(i * 3 - 20, t, "en", [None, "b", "a", "ab", "c"][min(i % 9, 4)], 0, "x", "y") for i, t in enumerate(texts)]
    return [*docs, docs[25], (None, "no id\n" + shared[0], None, None, None, None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
