"""Token counts per document from a stored table of counts by content.

A count depends only on a text's content and the vocabulary, so both are digested and looked
up in a table of earlier counts. Only distinct texts that are missing there are encoded; their
counts are appended for the next run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.tokens import ignores_blanks, packed_encoder

COUNTS = "content binary, tokenizer string, n_tokens long"


def file_digest(path: str) -> str:
    """SHA-256 of a vocabulary file: a changed file is another version."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens in a text column without nulls."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = packed_encoder(tokenizer)
        for texts in batches:
            yield pd.Series([len(ids) // 4 for ids in encode(texts)], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``cache`` is the folder of the table of counts; it is created when missing and grows by the
    distinct texts that it lacked. Null texts count as empty. Repeated rows stay repeated, and
    other columns are not carried along.
    """
    spark = docs.sparkSession
    version = file_digest(tokenizer)
    text = F.coalesce(F.col(text_column), F.lit(""))
    # Where blanks never make tokens, texts that differ in them alone share a count.
    plain = F.trim(F.regexp_replace(text, r"[ \t\r\n]+", " ")) if ignores_blanks(tokenizer) else text
    keyed = docs.select(F.col(id_column), F.octet_length(text).cast("long").alias("n_bytes"),
                        plain.alias("plain"), F.unhex(F.sha2(plain, 256)).alias("content"))

    spark.createDataFrame([], COUNTS).write.mode("ignore").parquet(cache)
    stored = spark.read.schema(COUNTS).parquet(cache).where(F.col("tokenizer") == version)
    missing = (keyed.groupBy("content").agg(F.first("plain").alias("plain"))
               .join(stored, "content", "left_anti"))
    (missing.select("content", F.lit(version).alias("tokenizer"), token_count(F.col("plain"), tokenizer).alias("n_tokens"))
     .write.mode("append").parquet(cache))

    # Two runs at once may both have appended a text.
    counts = (spark.read.schema(COUNTS).parquet(cache).where(F.col("tokenizer") == version)
              .groupBy("content").agg(F.max("n_tokens").alias("n_tokens")))
    return keyed.join(counts, "content").select(id_column, "n_bytes", "n_tokens")
