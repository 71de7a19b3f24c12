"""From raw documents to training tokens, in five stages.

Each stage reads what its predecessor wrote, so a run that breaks off loses one stage at most:

1. quality rules drop documents that aren't prose
2. lines that recur across documents stay in one of them
3. one document of each group of near duplicates stays
4. sources are mixed to target weights, by leaving out or repeating documents
5. texts become token ids, and these are decoded again for review
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import bpe, jobs, line_dedup, mixing, quality, simhash
from gridlens.llm.storage import stored, tables_written
from gridlens.sources.tables import FileSystem


def good_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return docs.where(quality.verdict(F.col("text"), lang=F.col("lang"))["kept"])


def unique_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines of 20 characters or more that three or more of them share; ``n_chars`` follows the text."""
    # Names that no column of the documents has.
    kept, dropped = ("_".join([name, *docs.columns]) for name in ("kept", "dropped"))
    cleaned = line_dedup.without_repeated_lines(docs, min_chars=20, min_docs=3, kept_as=kept, dropped_as=dropped)
    values = {"text": F.col(kept), "n_chars": F.length(kept).cast("long")}
    return cleaned.select(*(values.get(name, F.col(name)).alias(name) for name in docs.columns))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints of three-word shingles differ in two bits or fewer."""
    return simhash.one_of_each_group(docs, shingle=3, distance=2)


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for, three times at most."""
    return mixing.mixed(docs, weights=(5, 2, 1), most=3)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document (packed, four bytes each), their number, and the text that they decode to."""
    both = bpe.round_trip(docs, jobs.vocabulary(), carried=["doc_id", "source"])
    return both.select("doc_id", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("quality rules", good_prose),
    ("line dedup", unique_lines),
    ("near duplicates", distinct_documents),
    ("source mix", weighted_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``.

    Once a stage's result is written, its predecessor's and all tables made on the way are removed.
    """
    docs, before = jobs.documents(spark, sf_dir), []
    for name, stage in STAGES:
        with tables_written() as written:
            docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        for path in before + written[:-1]:
            FileSystem(spark).remove(path)
        before = written[-1:]
    return docs
