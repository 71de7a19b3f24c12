"""Draw the documents that resemble a target corpus, by importance resampling over hashed word runs.

Runs of one to three words fall into a fixed number of buckets. How much likelier a bucket is in the
target texts than in the documents gives its gain, and one array of gains scores every document.
Random noise from the document's id turns the highest scores into a weighted draw without replacement.

The draw needs no sort of all scores: a quantile sketch names a bracket that should hold the last
score drawn, exact counts outside it confirm or widen it, and only the bracket is sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.llm.storage import stored

BUCKETS = 10_000
#: Longest run of words that counts as a feature.
LONGEST = 3
#: Bytes with A-Z in lower case and a blank for every other ASCII byte that is neither letter nor digit.
FOLDED = bytes(b | 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Long texts are hashed in pieces of about so many bytes, and about so many words are hashed at a time.
PIECE_BYTES, WORDS_AT_ONCE = 1 << 20, 1 << 18
#: A bracket of at most so many scores is sorted; a larger one is narrowed by another sketch.
SORTED = 1 << 20
#: Share of all scores on either side of the wanted one that a first bracket takes in, above the sketch's usual error.
MARGIN = 0.02

Piece = tuple[list[bytes], int]


# ------------------------------------------------------------------- hashing


def moved(crc: np.ndarray, table: np.ndarray, times: np.ndarray | int) -> np.ndarray:
    return table[times, 0, crc & 255] ^ table[times, 1, crc >> 8 & 255] ^ table[times, 2, crc >> 16 & 255] ^ table[times, 3, crc >> 24]


@lru_cache(maxsize=None)
def shifts(level: int) -> np.ndarray:
    """What 0 to 63 times ``64 ** level`` zero bytes make of each byte of a checksum, by number and byte."""
    if level:
        below = shifts(level - 1)
        step = lambda crc: moved(moved(crc, below, 63), below, 1)
    else:
        one = np.array([zlib.crc32(b"\0", v) ^ zlib.crc32(b"\0") for v in range(256)], np.uint32)
        step = lambda crc: one[crc & 255] ^ crc >> 8
    rows = [np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)]
    for _ in range(63):
        rows.append(step(rows[-1]))
    return np.stack(rows)


def followed(crc: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Checksums to combine, by exclusive or, with that of the ``size`` bytes that follow."""
    crc, level = moved(crc, shifts(0), size & 63), 1
    while len(rest := np.flatnonzero(size := size >> 6)):
        crc[rest] = moved(crc[rest], shifts(level), size[rest] & 63)
        level += 1
    return crc


def pieces(text: bytes) -> Iterator[Piece]:
    """Words of a text piece by piece, and how many of them are repeated from the piece before."""
    text, start, carried = text.translate(FOLDED), 0, []
    while start < len(text):
        end = text.find(b" ", start + PIECE_BYTES)
        end = len(text) if end < 0 else end
        words = carried + text[start:end].split()
        yield words, len(carried)
        start, carried = end, words[1 - LONGEST:]


def feature_buckets(run: list[Piece]) -> tuple[np.ndarray, np.ndarray]:
    """Piece and bucket of every feature that ends in a word of its own piece.

    Each word is hashed once; the checksum of a run follows from those of its words.
    """
    words = list(chain.from_iterable(words for words, _ in run))
    counts = np.array([len(words) for words, _ in run])
    piece = np.repeat(np.arange(len(run)), counts)
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    own = place >= np.array([carried for _, carried in run])[piece]
    crc = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    size = np.fromiter(map(len, words), np.int64, len(words))
    blank_first = followed(np.full(len(words), zlib.crc32(b" "), np.uint32), size) ^ crc
    found, ending = [(piece[own], crc[own])], crc
    for before in range(1, LONGEST):
        ending = np.append(np.uint32(0), followed(ending[:-1], size[1:] + 1) ^ blank_first[1:])[:len(words)]
        whole = own & (place >= before)
        found.append((piece[whole], ending[whole]))
    return np.concatenate([p for p, _ in found]), (np.concatenate([c for _, c in found]) % BUCKETS).astype(np.int64)


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Text and bucket of every feature, then text and number of words of every piece, some pieces at a time."""
    run, of, n_words = [], [], 0

    def taken():
        text = np.array(of)
        piece, bucket = feature_buckets(run)
        return text[piece], bucket, text, np.array([len(words) - carried for words, carried in run])

    for i, text in enumerate(texts.cast(pa.binary())):
        for piece in pieces(text.as_py() or b""):
            run.append(piece)
            of.append(i)
            n_words += len(piece[0])
            if n_words >= WORDS_AT_ONCE:
                yield taken()
                run, of, n_words = [], [], 0
    if run:
        yield taken()


# ------------------------------------------------------------------- weights


def histogram(texts: DataFrame, text_column: str = "text") -> np.ndarray:
    """Number of features of all texts by bucket. Each task adds up its own texts before anything is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, bucket, _, _ in features(batch.column(0)):
                total += np.bincount(bucket, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select(text_column).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in counted.collect():  # one row per bucket
        out[bucket] = n
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier each bucket is in the target, with one feature added to every bucket."""
    all_source, all_target = float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_source + BUCKETS) / ((s + 1) * (all_target + BUCKETS))))
                     for s, t in zip(source.astype(float), target.astype(float))], np.int64)


def noise(id_column: Column, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number that a document's id fixes."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_column.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))


def weighed(docs: DataFrame, gain: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id, number of words and features, and the sum of the features' gains of every document."""
    rows = docs.select(id_column, F.col(text_column).alias("text"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = np.zeros((3, len(batch)), np.int64)
            for text, bucket, piece_text, n_words in features(batch.column(1)):
                totals[0] += np.bincount(piece_text, n_words, len(batch)).astype(np.int64)
                totals[1] += np.bincount(text, minlength=len(batch))
                totals[2] += np.bincount(text, gain[bucket], len(batch)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, totals)], names)

    schema = T.StructType([rows.schema[0], *(T.StructField(n, T.LongType()) for n in ("n_words", "n_features", "weight"))])
    names = schema.names
    return rows.mapInArrow(weigh, schema)


# ---------------------------------------------------------------------- draw


def bracket(scores: DataFrame, wanted: int, total: int) -> tuple[int, int, int, int]:
    """Bounds that hold the ``wanted``-th highest of ``total`` scores, the number of scores above them, and of those within.

    A sketch proposes bounds, each pair twice as far from the wanted rank as the one before, up to all
    scores. The first pair stands between which exact counts put the wanted score.
    """
    rank, margins = 1 - wanted / total, [MARGIN]
    while margins[-1] < 1:
        margins.append(2 * margins[-1])
    ranks = [min(max(rank + side * m, 0.0), 1.0) for m in margins for side in (-1, 1)]
    proposed = F.kll_sketch_get_quantile_bigint(F.kll_sketch_agg_bigint("score"), F.array(*map(F.lit, ranks)))
    least, most, bounds = scores.agg(F.min("score"), F.max("score"), proposed).first()
    for low, high in [*zip(bounds[::2], bounds[1::2]), (least, most)]:
        above, within = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < wanted <= above + within:
            return low, high, above, within
    raise ValueError(f"there are fewer than {wanted} scores")


def last_drawn(ranked: DataFrame, wanted: int, total: int) -> Column:
    """The ``place`` of the ``wanted``-th row of ``ranked`` (score, place), as a literal."""
    while True:
        low, high, above, within = bracket(ranked, wanted, total)
        ranked, wanted = ranked.where(F.col("score").between(low, high)), wanted - above
        if within <= SORTED or low == high or within == total:
            break
        total = within
    place = ranked.orderBy("place").offset(wanted - 1).limit(1).first()["place"]
    return F.struct(*(F.lit(place[f.name]).cast(f.dataType).alias(f.name) for f in ranked.schema["place"].dataType))


def numbered(rows: DataFrame, order: str) -> DataFrame:
    """``rows`` with ``rank``, from 1 in rising ``order``. No task orders more than its range of them."""
    ranges = stored(rows.repartitionByRange(order).withColumn("range", F.spark_partition_id()), "ranges")
    # One row per range of rows.
    before = F.coalesce(F.sum("size").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = ranges.groupBy("range").agg(F.count(F.lit(1)).alias("size")).select("range", before.alias("before"))
    within = F.row_number().over(Window.partitionBy("range").orderBy(order))
    return ranges.withColumn("within", within).join(starts, "range").select(*rows.columns, (F.col("before") + F.col("within")).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``weight`` adds up the gains of the document's features towards the texts of ``target``; ``score``
    adds the noise of its id. Of the documents with ``min_words`` words or more, the ``percent`` with the
    highest scores are drawn and ranked from 1, ties to the smaller id and null ids last; others have a
    null rank. Words are stretches of ASCII letters, digits and all characters beyond ASCII.

    Null and empty texts have no features and a weight of 0. Rows that repeat an id count one by one. A
    text of any length is hashed in pieces. Without documents the result is empty; without target texts all gains
    still follow from the added counts. Other columns are not carried along.
    """
    gain = gains(histogram(docs, text_column), histogram(target, text_column))
    scored = stored(weighed(docs, gain, id_column, text_column).withColumn("score", F.col("weight") + noise(F.col(id_column), seed))
                    .withColumn("row", F.monotonically_increasing_id()), "scores")
    row_id = F.col(id_column)
    place = F.struct((-F.col("score")).alias("score"), row_id.isNull().alias("no_id"), row_id.alias("id"), "row")
    scored = scored.withColumn("place", place)
    fit = F.col("n_words") >= min_words
    total = scored.where(fit).count()
    wanted = percent * total // 100
    columns = [id_column, "n_features", "weight", "score"]
    unranked = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return scored.select(*columns, unranked)
    drawn = fit & (F.col("place") <= last_drawn(scored.where(fit).select("score", "place"), wanted, total))
    ranked = numbered(scored.where(drawn).select(*columns, "place"), "place").select(*columns, "rank")
    return ranked.union(scored.where(~drawn).select(*columns, unranked))
