"""How the words of each source differ from those of the other sources of its language.

Tasks split and count words with Arrow's own functions and hand on one count per word and source.
The merged counts of a language are dealt into shards of its words; each shard becomes a matrix of
words by sources, in which all divergences are sums down the columns. All arithmetic is in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.storage import stored

#: Separates words: every ASCII character that isn't a letter.
NO_LETTERS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Shares are given in parts of this.
WHOLE = 10 ** 9
#: Bytes of text split at a time, and partial counts kept by a task before they are merged.
SPLIT_BYTES, HELD_COUNTS = 1 << 24, 1 << 21
#: Cells of a shard's matrix.
SHARD_CELLS = 1 << 17

KEYS = ["lang", "source", "term"]
COUNTS = "lang string, source string, term string, n long, docs long"
PARTS = "lang string, source string, part string, item string, value long"


# -------------------------------------------------------------------- counts


def split_runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``SPLIT_BYTES`` of text each; a longer text makes one of its own."""
    ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + SPLIT_BYTES)))
        yield batch.slice(start, end - start)
        start = end


def count_words(rows: pa.RecordBatch) -> pa.Table:
    """Occurrences of every word by language and source, and the texts that hold it.

    Each language and source also has a row for the empty word, which no text holds, so that none is lost.
    """
    words = pc.split_pattern_regex(pc.ascii_lower(rows["text"]), pattern=NO_LETTERS)
    coded = pc.list_flatten(words).dictionary_encode()
    of, word = pc.list_parent_indices(words).to_numpy(), coded.indices.to_numpy().astype(np.int64)
    group = pa.StructArray.from_arrays([rows["lang"], rows["source"]], ["lang", "source"])
    pairs = pa.table({"lang": group.field(0).dictionary_encode().indices, "source": group.field(1).dictionary_encode().indices})
    group = pairs["lang"].to_numpy().astype(np.int64) * len(rows) + pairs["source"].to_numpy()
    found = pa.table({"text": of, "word": word}).group_by(["text", "word"]).aggregate([([], "count_all")])
    found = found.append_column("group", pa.array(group[found["text"].to_numpy()]))
    counts = found.group_by(["group", "word"]).aggregate([("count_all", "sum"), ([], "count_all"), ("text", "min")])
    row = counts["text_min"].combine_chunks()
    terms = coded.dictionary.cast(pa.string()).take(counts["word"].combine_chunks())
    out = pa.table({"lang": rows["lang"].take(row), "source": rows["source"].take(row), "term": terms,
                    "n": counts["count_all_sum"], "docs": counts["count_all"]})
    groups = pa.table({"lang": rows["lang"], "source": rows["source"]}).group_by(["lang", "source"]).aggregate([])
    none = pa.array(np.zeros(len(groups), np.int64))
    groups = groups.append_column("term", pa.array([""] * len(groups), pa.string())).append_column("n", none).append_column("docs", none)
    return pa.concat_tables([out.filter(pc.not_equal(out["term"], "")), groups.select(out.column_names)])


def merged(counts: list[pa.Table]) -> pa.Table:
    total = pa.concat_tables(counts).group_by(KEYS).aggregate([("n", "sum"), ("docs", "sum")])
    return total.rename_columns([*KEYS, "n", "docs"])


def partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts of a task's texts. They are merged as they come, and handed on once many are left after that."""
    held, size = [], 0
    for batch in batches:
        for rows in split_runs(batch):
            held.append(count_words(rows))
            size += len(held[-1])
            if size >= HELD_COUNTS:
                held = [merged(held)]
                size = len(held[0])
                if size >= HELD_COUNTS // 2:
                    yield from held[0].to_batches(10_000)
                    held, size = [], 0
    if held:
        yield from merged(held).to_batches(10_000)


# --------------------------------------------------------------- divergences


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(WHOLE * counts / totals) without a product that leaves 64 bits, for totals up to 9e15."""
    out, rest = np.zeros_like(counts), counts
    for _ in range(3):
        rest = rest * 1000
        out = out * 1000 + rest // totals
        rest = rest % totals
    return out + 1


def differ(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def shard_divergences(shard: pa.Table, best: int) -> pa.Table:
    """Divergence of every pair of sources over a shard's words, and each source's ``best`` words.

    The shard has a row for each word and source that go together, and for each source one with an
    empty word. Its ``total`` and ``lang_total`` are what shares are taken of, two for every word included.
    """
    order = np.argsort(np.array(shard["source"].to_pylist(), object), kind="stable")
    shard = shard.take(order)
    sources, terms = (shard[c].combine_chunks().dictionary_encode() for c in ("source", "term"))
    totals = np.zeros(len(sources.dictionary), np.int64)
    totals[sources.indices.to_numpy()] = shard["total"].to_numpy()
    counts = np.zeros((len(terms.dictionary), len(totals)), np.int64)
    counts[terms.indices.to_numpy(), sources.indices.to_numpy()] = shard["n"].to_numpy()
    words, names = terms.dictionary.to_pylist(), sources.dictionary.to_pylist()
    real = [i for i, w in enumerate(words) if w]
    counts, words = counts[real], [words[i] for i in real]
    own = shares(counts + 2, totals)
    lang = shares(counts.sum(1) + 2, shard["lang_total"][0].as_py())
    out = {"source": [], "part": [], "item": [], "value": []}

    def add(source: str, part: str, items: list[str], values: np.ndarray) -> None:
        for name, column in zip(out, ([source] * len(items), [part] * len(items), items, values.tolist())):
            out[name] += column

    for i, source in enumerate(names):
        others = [j for j in range(len(names)) if j != i]
        add(source, "pair", [names[j] for j in others], differ(own[:, [i]], own).sum(0)[others])
        more = np.flatnonzero((counts[:, i] > 0) & (own[:, i] > lang))
        value = differ(own[more, i], lang[more])
        first = sorted(range(len(more)), key=lambda k: (-value[k], words[more[k]].encode()))[:best]
        add(source, "term", [words[more[k]] for k in first], value[first])
    return pa.table({"lang": [shard["lang"][0].as_py()] * len(out["item"]), **out},
                    pa.schema([(n, pa.int64() if n == "value" else pa.string()) for n in ("lang", "source", "part", "item", "value")]))


def source_divergences(docs: DataFrame, min_docs: int = 10, best: int = 10, lang_column: str = "lang", source_column: str = "source",
                       text_column: str = "text") -> DataFrame:
    """(lang, source, part, item, value, rank): how far each source is from the others of its language, and by which words.

    A language keeps the words found in ``min_docs`` of its documents. Each source and the language as a
    whole give every such word a share. In part ``pair``, ``value`` is the sum over all words of the squared
    difference of two sources' shares by their sum, for every other source. In part ``term`` it is that of one word
    which the source uses more than its language does, for the ``best`` of them. Ranks go by falling value, then by item.

    Words are stretches of ASCII letters and of all characters beyond ASCII, in lower case as far as they
    are ASCII. Null texts, languages and sources count as empty ones. A source without words, or a language that keeps none,
    still has its pairs. Repeated rows count one by one. Other columns are not carried along.
    """
    columns = [F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang_column, "lang"), (source_column, "source"), (text_column, "text"))]
    partial = docs.select(*columns).mapInArrow(partial_counts, COUNTS)
    # Dealt by word, all that follows up to the stored table needs no other shuffle.
    by_word = partial.repartition("lang", "term").groupBy(*KEYS).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = by_word.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("by_source"))
    # One row per word with a column of its sources.
    words = stored(kept.where((F.col("docs") >= min_docs) | (F.col("term") == "")).select("lang", "term", "by_source"), "words")

    counts = words.select("lang", "term", F.explode("by_source").alias("s")).select("lang", "term", "s.source", "s.n")
    of_lang = Window.partitionBy("lang")
    in_lang = words.groupBy("lang").agg((F.count(F.lit(1)) - 1).alias("kept"))
    sources = (counts.groupBy("lang", "source").agg(F.sum("n").alias("n")).join(in_lang, "lang")
               .withColumn("shards", F.ceil(F.col("kept") * F.count(F.lit(1)).over(of_lang) / SHARD_CELLS))
               .select("lang", "source", (F.col("n") + 2 * F.col("kept")).alias("total"),
                       (F.sum("n").over(of_lang) + 2 * F.col("kept")).alias("lang_total"), F.greatest("shards", F.lit(1)).alias("shards")))
    sources = stored(sources, "source-totals")
    spread = counts.where("term != ''").join(sources, ["lang", "source"]).withColumn("shard", F.pmod(F.xxhash64("term"), "shards"))
    heads = sources.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)))
    columns = ["lang", "shard", "source", "term", "n", "total", "lang_total"]
    sharded = spread.select(*columns).union(heads.withColumns({"term": F.lit(""), "n": F.lit(0).cast("long")}).select(*columns))
    parts = sharded.groupBy("lang", "shard").applyInArrow(lambda shard: shard_divergences(shard, best), PARTS)

    # Words are in one shard each, so only pairs have several values to add.
    whole = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    ranked = whole.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= best))
