"""Jobs over the text tables: each takes (spark, source folder), reads whole tables, and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import (bpe, chat, divergence, line_dedup, mixing, personal_data, quality, resampling, simhash, token_counts, token_files,
                          top_scores, toxicity)
from gridlens.llm.storage import lasting_folder, shared_folder, stored

#: Context length of the model that token counts are checked against.
MOST_TOKENS = 2048
#: Closes every document in token files.
END_ID = 1


def vocabulary() -> str:
    """The lower-casing BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def sha256(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes, or of a binary value, in lower-case hex."""
    return F.sha2(text, 256)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to token ids and decode them again; digests of both."""
    both = bpe.round_trip(documents(spark, folder), vocabulary())
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       sha256(F.col("ids")).alias("ids_sha256"), sha256(F.col("decoded")).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_scores.top_scores(vectors, F.col("vec_id") % 20 == 0, k=20, scale=64)


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card and phone numbers, disguised ones included."""
    found = personal_data.personal_data(documents(spark, folder))
    counts = [personal_data.count_kind(F.col("plain"), kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, sha256(F.col("plain")).alias("base_sha256"), "spans")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is taken so that sources weigh 5, 2 and 1 in turn."""
    return mixing.mix_sources(documents(spark, folder), weights=(5, 2, 1), most=3)


def unique_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines found in three or more documents from all but the newest of them; a digest of what stays."""
    cleaned = line_dedup.without_repeated_lines(documents(spark, folder), min_chars=20, min_docs=3)
    n_lines = F.length(F.regexp_replace("text", r"[^\n]+", "")) + 1
    return cleaned.select("doc_id", n_lines.cast("long").alias("n_lines"), "n_dropped", sha256(F.col("kept")).alias("kept_sha256"))


def corpus_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as binary token files in order of their ids, and read the files back."""
    out = shared_folder(spark, "token-files")
    token_files.write_token_files(documents(spark, folder), vocabulary(), out, END_ID)
    return token_files.read_token_files(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in every document, learnt from the labelled ones."""
    docs = documents(spark, folder)
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.severity(docs, model)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether it passes the quality rules."""
    return quality.judge_quality(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "symbols_per_word", "stop_word_share", "dup_line_share")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of three-word shingles differ in two bits or fewer."""
    groups = simhash.near_duplicates(documents(spark, folder), shingle=3, distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it is over the model's context length.

    Counts are kept in the shared folder, so that later runs encode only texts that are new."""
    counts = token_counts.count_tokens(documents(spark, folder), vocabulary(), lasting_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the twentieth of all documents that most resembles the benchmark texts; every document's weight, score and rank."""
    return resampling.resample(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), percent=5, min_words=20, seed=42)


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's words are from those of the other sources in its language, and the words that set it apart."""
    return divergence.source_divergences(documents(spark, folder), min_docs=10, best=10)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Write conversations as training examples, read them back, and digest each one's turns and the text trained on."""
    read = chat.conversations_of(stored(chat.training_examples(conversations), "chat-examples"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("replies", "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), sha256(said).alias("turns_sha256"),
                       F.length(trained).cast("long").alias("loss_chars"), sha256(trained).alias("loss_sha256"), F.col("chars").alias("formatted_chars"))
