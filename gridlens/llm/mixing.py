"""Mix sources to target weights by repeating or leaving out whole documents.

Every document has a fixed hash, and a source takes the documents whose hash lies below a
threshold once more than the others. The threshold is found from sums: sizes are added up by
source and hash bucket, the bucket in which the budget runs out is divided into finer ones, and
so on until it holds single documents. Nothing is sorted, and a rerun takes the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.storage import stored

#: ASCII white space, which alone separates words.
BLANKS = r"[\x20\x09-\x0D]+"
#: Hash bits that each level of buckets adds, and the number of levels. 48 bits tell documents apart.
LEVEL_BITS, LEVELS = 12, 4


def word_count(text: Column) -> Column:
    """Number of stretches without ASCII white space; 0 for null."""
    parts = F.split(text, BLANKS)
    ends = (F.element_at(parts, 1) == "").cast("int") + ((F.size(parts) > 1) & (F.element_at(parts, -1) == "")).cast("int")
    return F.coalesce(F.size(parts) - ends, F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """(source, source_size, target) from one row (source, source_size) per source.

    The sources take ``weights`` in turn by code point, null last, and share the sum of all sizes. No target
    exceeds ``most`` times its source's size: a source is at that limit if its limit per weight is
    below the level at which the others share the rest. The windows see one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    limit = F.col("source_size") * F.lit(float(most))
    level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    return (sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn + 1).cast("int")))
            .withColumn("limit", limit)
            .withColumn("before", F.coalesce(F.sum("limit").over(level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("open", F.sum("weight").over(level.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
            .withColumn("share", (F.sum("source_size").over(everything) - F.col("before")) / F.col("open"))
            # The first source that its share doesn't fill to the limit sets the level; shares only fall behind it.
            .withColumn("level", F.max(F.when(F.col("share") * F.col("weight") <= F.col("limit"), F.col("share"))).over(everything))
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target")))


def thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """(source, threshold): documents with a smaller ``spot`` add up to the source's ``budget``, to within half a document.

    ``sized`` has source, size and spot, a hash of ``LEVEL_BITS * LEVELS`` bits; ``budgets`` has
    source and budget. Each level reads only the bucket where the budget ran out before.
    """
    found = budgets.select("source", F.col("budget").cast("double").alias("left"), F.lit(0).cast("long").alias("threshold"))
    for level in range(1, LEVELS + 1):
        width = 1 << LEVEL_BITS * (LEVELS - level)
        span = width << LEVEL_BITS
        at = found.select(F.col("source").alias("name"), "left", "threshold")
        inside = sized.join(at, sized["source"].eqNullSafe(at["name"])
                            & F.col("spot").between(F.col("threshold"), F.col("threshold") + F.lit(span - 1)))
        sums = (inside.groupBy("name", "left", (F.col("spot") - F.col("spot") % width).alias("bucket"))
                .agg(F.sum("size").cast("double").alias("size")))
        below = F.sum("size").over(Window.partitionBy("name").orderBy("bucket"))
        # The bucket that the budget ends in; at the last level it is taken if that comes nearer.
        ends = F.col("below") - (F.col("size") / 2 if level == LEVELS else F.lit(0.0)) > F.col("left")
        cut = (sums.withColumn("below", below).where(ends).groupBy("name")
               .agg(F.min_by(F.struct("bucket", (F.col("left") - F.col("below") + F.col("size")).alias("left")), "bucket").alias("cut")))
        found = stored(found.join(cut, found["source"].eqNullSafe(cut["name"]), "left").select(
            # Without such a bucket, all that was looked at is taken.
            "source", F.coalesce("cut.left", F.lit(0.0)).alias("left"),
            F.coalesce("cut.bucket", F.col("threshold") + F.lit(span)).alias("threshold")), "thresholds")
    return found.select("source", "threshold")


def spot(id_column: Column, text: Column, seed: int) -> Column:
    """A document's fixed place among ``2 ** (LEVEL_BITS * LEVELS)``. Rows that repeat an id and its text share it."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_column, F.coalesce(text, F.lit(""))), 64 - LEVEL_BITS * LEVELS)


def mix_plan(sized: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """(source, source_size, target, whole, threshold), one row per source of ``sized`` (source, size, spot).

    All documents of a source are taken ``whole`` times, and once more if their spot is below the threshold.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    targets = stored(source_targets(sizes, weights, most).withColumn("whole", whole), "targets")
    budgets = targets.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"))
    cuts = thresholds(sized, budgets).withColumnRenamed("source", "cut_source")
    plan = targets.join(cuts, targets["source"].eqNullSafe(cuts["cut_source"])).drop("cut_source")
    # Stored, its size is known when the documents are joined to it, so a small plan is broadcast at once.
    return stored(plan, "mix-plan")


def copies(plan: Column, spot: Column, most: float) -> Column:
    """How often a document at ``spot`` is taken by its source's plan."""
    return F.least(plan["whole"] + (spot < plan["threshold"]).cast("long"), F.lit(int(most)).cast("long"))


def sized_documents(docs: DataFrame, seed: int, id_column: str, source_column: str, text_column: str) -> DataFrame:
    """(doc_id, source, size, spot) as a stored table, which all further steps read instead of the texts."""
    return stored(docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"),
                              spot(F.col(id_column), F.col(text_column), seed).alias("spot")), "sizes")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3, seed: int = 0,
                id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``size`` in words, ``source_size``, ``target``, ``copies`` and ``taken`` words.

    Sources share the size of the whole corpus by ``weights`` (see ``source_targets``). A source with
    a target of 2.3 times its size takes all its documents twice and some of them a third time.
    Null texts have no words, null sources are one source, and rows that repeat an id and its text are
    taken alike. Other columns are not carried along.
    """
    sized = sized_documents(docs, seed, id_column, source_column, text_column)
    plan = mix_plan(sized, weights, most).select(F.struct("*").alias("plan"))
    return (sized.join(plan, sized["source"].eqNullSafe(plan["plan"]["source"]))
            .withColumn("copies", copies(F.col("plan"), F.col("spot"), most))
            .select(F.col("doc_id").alias(id_column), "size", "plan.source_size", "plan.target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def mixed(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3, seed: int = 0,
          id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` as often as ``mix_sources`` takes them. Texts stay where they are: only the plan travels."""
    plan = mix_plan(sized_documents(docs, seed, id_column, source_column, text_column), weights, most).select(F.struct("*").alias("plan"))
    rows = docs.select(F.struct("*").alias("row"))
    row = rows["row"]
    taken = copies(F.col("plan"), spot(row[id_column], row[text_column], seed), most)
    return (rows.join(plan, row[source_column].eqNullSafe(plan["plan"]["source"]))
            .select("row", F.explode(F.array_repeat(F.lit(0), taken.cast("int")))).select("row.*"))
