"""Near-duplicate documents by SimHash: fingerprints that differ in few bits.

Fingerprints within ``distance`` bits of each other are found without comparing all pairs. The
64 bits are divided into parts, bits that tend to agree together in one part, and every part
gets a threshold of its own. If the thresholds add up to ``distance - parts + 1``, any two close
fingerprints are within the threshold of at least one part (the generalised pigeonhole
principle), so only those that meet in a part are compared, over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.components import connected
from gridlens.llm.storage import stored

BITS = 64
SEED = 42
#: Fingerprints that meet in one part value before they are divided once more.
BUCKET = 4096
#: Fingerprints compared with a bucket at a time.
BLOCK = 512


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit integer: a bit is set if over half of the shingles' hashes have it."""
    words = text.lower().split()  # of bytes: A-Z and ASCII white space alone
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], "<u8")
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """Fingerprint of each text of a column; zero for null and wordless texts."""

    @F.pandas_udf("long")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return compute(F.coalesce(text.cast("binary"), F.lit(b"")))


def bit_agreement(marks: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have both of any two bits set (64 x 64)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
            n += len(bits)
        yield pa.RecordBatch.from_pydict({"pair": np.arange(BITS * BITS + 1), "n": np.append(both.ravel(), n).astype(np.int64)})

    rows = marks.select("mark").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect()
    counts = np.zeros(BITS * BITS + 1)
    for pair, n in rows:
        counts[pair] = n
    return int(counts[-1]), counts[:-1].reshape(BITS, BITS)


def grouped_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Divide the bits into ``parts`` groups of nearly equal size, each grown from the bits most correlated with it."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = list(range(BITS)), []
    for left in range(parts, 0, -1):
        group = [free.pop(0)]
        while len(group) < (len(free) + len(group)) // left:
            best = max(free, key=lambda bit: related[bit, group].sum())
            free.remove(best)
            group.append(best)
        groups.append(sorted(group))
    return groups


def thresholds(n: int, both: np.ndarray, groups: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """The cheapest thresholds by part, -1 for a part that is never looked at, and their estimated cost.

    The cost of a threshold is the number of pairs expected within it, from the bits' shares, and
    the rows needed to look them up. Dynamic programming over the parts finds the least sum.
    """
    share = np.diag(both) / max(n, 1)
    best = {0: (0.0, [])}
    for group in groups:
        within = np.zeros(distance + 1)  # chance that two fingerprints differ in so many of the part's bits
        within[0] = 1
        for bit in group:
            differ = 2 * share[bit] * (1 - share[bit])
            within = within * (1 - differ) + np.append(0, within[:-1]) * differ
        cost, probes = [0.0], 0
        for radius in range(distance + 1):
            probes += len(list(combinations(group, radius)))
            cost.append(n * float(n) * within[:radius + 1].sum() / 2 + 20 * n * probes)
        step = {}
        for total, (spent, chosen) in best.items():
            for threshold, more in enumerate(cost, -1):
                key = total + threshold
                if key not in step or spent + more < step[key][0]:
                    step[key] = (spent + more, [*chosen, threshold])
        best = step
    return best[distance - len(groups) + 1]


def plan_parts(marks: DataFrame, distance: int) -> list[tuple[int, int]]:
    """(bit mask, threshold) of the parts to look at, for the number of parts that is cheapest for these fingerprints."""
    n, both = bit_agreement(marks)
    options = []
    for parts in range(max(1, distance), distance + 3):
        groups = grouped_bits(n, both, parts)
        cost, chosen = thresholds(n, both, groups, distance)
        options.append((cost, [(sum(1 << b for b in g), t) for g, t in zip(groups, chosen) if t >= 0]))
    return min(options)[1]


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def meetings(marks: DataFrame, parts: list[tuple[int, int]]) -> DataFrame:
    """(part, value, mark, home): each fingerprint at its value of every part, and as a guest at the values within the threshold."""
    rows = []
    for part, (mask, threshold) in enumerate(parts):
        bits = [b for b in range(BITS) if mask >> b & 1]
        flips = [sum(1 << b for b in few) for radius in range(threshold + 1) for few in combinations(bits, radius)]
        value = F.col("mark").bitwiseAND(F.lit(signed(mask)))
        rows += [F.struct(F.lit(part).alias("part"), value.bitwiseXOR(F.lit(signed(flip))).alias("value"), F.lit(flip == 0).alias("home"))
                 for flip in flips]
    return marks.select("mark", F.explode(F.array(*rows)).alias("at")).select("at.part", "at.value", "mark", "at.home")


def divided(rows: DataFrame, parts: list[tuple[int, int]], distance: int) -> DataFrame:
    """Split part values where many fingerprints meet.

    Two of them within ``distance`` bits agree in at least one of ``distance + 1`` sections of the
    other bits, so they still meet where these agree.
    """
    crowded = rows.groupBy("part", "value").count().where(F.col("count") > BUCKET).select("part", "value", F.lit(True).alias("crowded"))
    sections = []
    for part, (mask, _) in enumerate(parts):
        others = [b for b in range(BITS) if not mask >> b & 1]
        masks = [signed(sum(1 << b for b in others[i::distance + 1])) for i in range(distance + 1)]
        sections.append(F.array(*map(F.lit, masks)))
    here = F.element_at(F.array(*sections), F.col("part") + 1)
    fine = F.transform(here, lambda mask, i: F.struct(i.alias("section"), F.col("mark").bitwiseAND(mask).alias("rest")))
    whole = F.array(F.struct(F.lit(-1).alias("section"), F.lit(0).cast("long").alias("rest")))
    return (rows.join(crowded, ["part", "value"], "left")
            .withColumn("fine", F.explode(F.when(F.col("crowded"), fine).otherwise(whole)))
            .select("part", "value", "fine.section", "fine.rest", "mark", "home"))


def bucket_links(marks: np.ndarray, home: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect the close fingerprints of one bucket: one for each that isn't the first of its group, not one a pair."""
    root, bits = np.arange(len(marks)), marks.view(np.uint64)

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    residents = np.flatnonzero(home)
    for at in range(0, len(residents), BLOCK):
        some = residents[at:at + BLOCK]
        for i, close in zip(some, np.bitwise_count(bits[some][:, None] ^ bits) <= distance):
            for j in np.flatnonzero(close & (root != root[i])):
                a, b = find(i), find(j)
                if a != b:
                    root[max(a, b)] = min(a, b)
    for i in range(len(marks)):
        if (first := find(i)) != i:
            yield int(marks[i]), int(marks[first])


def links(marks: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints (``mark``) that join all within ``distance`` bits, directly or over others."""
    parts = plan_parts(marks, distance)
    key = ["part", "value", "section", "rest"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        if not len(table):
            return
        keys = np.stack([table[c].to_numpy().astype(np.int64) for c in key])
        marks, home = table["mark"].to_numpy().astype(np.int64), table["home"].to_numpy()
        starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(0)))
        ends = np.append(starts[1:], len(marks))
        found = [link for a, b in zip(starts, ends) if b - a > 1 for link in bucket_links(marks[a:b], home[a:b], distance)]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    rows = divided(meetings(marks, parts), parts, distance)
    return rows.repartition(*key).sortWithinPartitions(*key).mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and ``component_id``.

    Words are stretches without ASCII white space, A-Z lower-cased. Documents are linked when their
    fingerprints differ in at most ``distance`` bits; ``component_id`` is the smallest id that can
    be reached over links. Documents without words have fingerprint zero and are linked like any
    other. Copies share a fingerprint, so each is compared once however often it occurs. A null id
    never names a component unless all ids in it are null. Other columns are not carried along.
    """
    marked = stored(docs.select(F.col(id_column).alias("doc_id"), fingerprints(F.col(text_column), shingle).alias("mark")), "fingerprints")
    first = marked.groupBy("mark").agg(F.min("doc_id").alias("first"))
    roots = connected(links(first.select("mark"), distance))
    rooted = first.join(roots, first["mark"] == roots["node"], "left").select("mark", "first", F.coalesce("root", "mark").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("mark", "component_id")
    return marked.join(named, "mark").select(F.col("doc_id").alias(id_column), F.col("mark").alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 3, distance: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents of ``docs`` that name their group of near duplicates; of rows that repeat an id and its text, one stays."""
    groups = near_duplicates(docs, shingle, distance, id_column, text_column)
    first = groups.where(F.col(id_column).eqNullSafe(F.col("component_id"))).select(F.col(id_column).alias("first")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.xxhash64(text_column).alias("body"))
    return (rows.join(first, rows["id"].eqNullSafe(first["first"]), "left_semi")
            .groupBy("id", "body").agg(F.first("row").alias("row")).select("row.*"))
