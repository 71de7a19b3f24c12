"""Token ids, counts and files against the tokenizers library itself."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridlens.llm import bpe, token_counts, token_files
from gridlens.llm.elias_fano import EliasFano
from gridlens.llm.storage import shared_folder


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_file(vocabulary)


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_merges_equal_the_library(library, vocabulary):
    pieces = bpe.word_pieces(vocabulary)
    texts = ["a" * 300, "ab" * 200 + "c", "x" * 64, "ΣΑΣ İstanbul", "we'll they've 'S", "é  b", "日本語 テスト", "🙂🙂", "1234 a1b2", ".,;", "don't,"]
    for text, packed in zip(texts, pieces.encode(texts)):
        assert np.frombuffer(packed, "<u4").tolist() == ids_of(library, text), text


def test_scans_and_heap_merge_alike(vocabulary):
    pieces = bpe.word_pieces(vocabulary)
    for word in ("understanding", "aaaaaaaa", "strengthened", "zqxj"):
        parts = [*pieces.inner[list(word[:-1].encode())].tolist(), int(pieces.last[ord(word[-1])])]
        scanned = pieces.merge_by_scan(np.array([parts]))[0]
        assert pieces.merge_by_heap(parts) == scanned[scanned >= 0].tolist()


def test_round_trip(docs, rows, library, vocabulary):
    ids = docs.select("text", bpe.encode_text(F.col("text"), vocabulary).alias("ids"))
    by_column = ids.withColumn("decoded", bpe.decode_ids(F.col("ids"), vocabulary)).collect()
    # The pass that makes both carries the text here to compare with.
    out = bpe.round_trip(docs.withColumn("sent", F.col("text")), vocabulary, carried=["sent"]).withColumnRenamed("sent", "text").collect()
    assert len(out) == len(rows) and Counter(map(str, out)) == Counter(map(str, by_column))
    for row in out:
        expected = ids_of(library, row["text"])
        assert np.frombuffer(row["ids"], "<u4").tolist() == expected
        assert row["decoded"] == library.decode(expected, skip_special_tokens=False)


def test_unknown_ids_are_left_out(vocabulary):
    assert bpe.word_pieces(vocabulary).decode(np.array([320, 4_000_000], "<u4").tobytes()) == "a</w>"


def test_counts_encode_only_what_the_table_lacks(spark, docs, rows, library, vocabulary):
    cache = shared_folder(spark, "counts")
    expected = Counter((r[0], len((r[1] or "").encode()), len(ids_of(library, r[1]))) for r in rows)
    stored = []
    for _ in range(2):
        found = Counter(map(tuple, token_counts.count_tokens(docs, vocabulary, cache).collect()))
        assert found == expected
        stored.append(spark.read.parquet(cache).count())
    assert stored[0] == stored[1] <= len({r[1] for r in rows})
    more = spark.createDataFrame([(1, "quite new words here")], "doc_id long, text string")
    token_counts.count_tokens(docs.select("doc_id", "text").union(more), vocabulary, cache).collect()
    assert spark.read.parquet(cache).count() == stored[0] + 1


@pytest.mark.parametrize("values", [[], [7], [-5, -5, 0, 3], [0] * 2000, [1 << 62, (1 << 62) + 1], list(range(0, 9_000_000, 4321))])
def test_elias_fano_gives_back_its_values(values):
    data = EliasFano.of(np.array(values, np.int64)).to_bytes()
    coded, used = EliasFano.from_bytes(data + b"more")
    assert used == len(data) and coded.select_many(np.arange(len(values))).tolist() == values
    assert all(coded.select_many(np.arange(a, min(a + 700, len(values)))).tolist() == values[a:a + 700] for a in range(0, len(values), 511))
    assert [coded.select(i) for i in range(0, len(values), 7)] == values[::7]


def test_boundaries_take_little_space():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 1000, 100_000))
    assert 8 * len(EliasFano.of(ends).to_bytes()) < 12 * len(ends)


def test_token_files_hold_the_corpus_in_order(spark, docs, rows, library, vocabulary):
    folder = shared_folder(spark, "files")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        token_files.write_token_files(docs, vocabulary, folder, end_id=1)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    read = token_files.read_token_files(spark, folder)
    files = spark.read.parquet(f"{folder}/files").count()
    assert read.rdd.getNumPartitions() == files > 1
    out = read.orderBy("start").collect()
    assert Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4"))) for r in out) == Counter((r[0], (*ids_of(library, r[1]), 1)) for r in rows)
    assert [r["start"] for r in out] == np.cumsum([0, *(r["n_tokens"] for r in out)])[:-1].tolist()
    known = [r["doc_id"] for r in out if r["doc_id"] is not None]
    assert known == sorted(known)


def test_empty_tables(spark, no_docs, vocabulary):
    assert no_docs.select(bpe.encode_text(F.col("text"), vocabulary)).count() == 0
    assert token_counts.count_tokens(no_docs, vocabulary, shared_folder(spark, "none")).count() == 0
    folder = shared_folder(spark, "no-files")
    token_files.write_token_files(no_docs, vocabulary, folder, end_id=1)
    assert token_files.read_token_files(spark, folder).count() == 0
