"""The pipeline's stages, each on what the one before it kept."""

from __future__ import annotations

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from gridlens.llm import jobs, storage


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up prose of two sources, with a shared line, near copies, junk, and odd rows."""
    prose = lambda i: " ".join(f"the thing{(i * 31 + j * j) % 997} of place{(i * 17 + j) % 991}" for j in range(60))
    rows = [(i, prose(i) + "\nthis same line stands in every text", "en", "b" if i % 3 else "a", 7) for i in range(30)]
    rows += [(100, rows[4][1], "en", "a", 7), (101, "### " * 80, "en", "a", 7), (102, None, None, None, None), rows[5],
             (200, prose(200) + "\nthis same line stands in every text", "en", "a", 7), (None, prose(77), "en", None, 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_stages(spark, corpus, no_docs):
    kept = [corpus]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept.append(stage(spark, kept[-1], "").cache())
        assert kept[-1].columns == corpus.columns
    _, good, unique, distinct, mix = kept
    ids = lambda frame: sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in frame.select("doc_id").collect())
    assert len(ids(good)) == 34 and not {(False, 101), (False, 102)} & set(ids(good))
    assert ids(unique) == ids(good) and unique.where("text like '%this same line%'").count() == 1
    assert unique.where(F.length("text") != F.col("n_chars")).count() == 0
    assert ids(distinct) == [(False, i) for i in range(30)] + [(False, 200), (True, 0)]
    assert set(ids(mix)) <= set(ids(distinct)) and len(ids(mix)) > 0
    tokens = corpus_pipeline.STAGES[-1][1](spark, mix, "")
    assert tokens.where("n_tokens > 0 and octet_length(ids) = 4 * n_tokens and decoded like 'the</w> thing</w>%'").count() == mix.count()


def test_stages_on_an_empty_table(spark, no_docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, "").count() == 0


def test_a_run_leaves_only_its_result(spark, corpus, tmp_path, monkeypatch):
    shared = tmp_path / "shared"
    monkeypatch.setattr(storage, "lasting_folder", lambda _, name: str(shared / name))
    corpus.write.parquet(str(tmp_path / "documents.parquet"))
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert [path.name.rsplit("-", 1)[0] for path in shared.iterdir()] == ["tokens"]
    assert tokens.count() > 0 and (tmp_path / "documents.parquet").exists()


def test_token_counts_are_kept_for_the_next_run(spark, corpus, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "lasting_folder", lambda _, name: str(tmp_path / name))
    corpus.write.parquet(str(tmp_path / "documents.parquet"))
    first = jobs.document_token_counts(spark, str(tmp_path)).collect()
    kept = spark.read.parquet(str(tmp_path / "token-counts")).count()
    assert sorted(map(str, jobs.document_token_counts(spark, str(tmp_path)).collect())) == sorted(map(str, first))
    assert spark.read.parquet(str(tmp_path / "token-counts")).count() == kept > 0
