"""Drop lines that recur across documents, keeping each in one document.

Lines travel as hashes with their document and position, never as text. They are range-
partitioned and sorted by hash and document, so that one pass over a partition sees the first
occurrence of a line before the others. A line that fills several partitions is cut between
documents; its runs are settled from their totals. Each document gets back a compressed bitmap
of the lines that it keeps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.storage import stored

LINES = "hi long, lo long, doc_id long, body long, position int"
RUNS = f"{LINES}, settled boolean, opens boolean"


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """(hi, lo, doc_id, body, position) of each line whose key has ``min_chars`` code points or more.

    ``docs`` has doc_id, body (which tells documents that share an id apart) and text. The key is
    the line without ASCII white space at both ends, A-Z lower-cased.
    """

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows, positions = [], [], []
            for row, text in enumerate(batch.column(2).to_pylist()):
                for position, line in enumerate(text.split(b"\n")):
                    key = line.strip().lower()
                    if len(key) >= min_chars and (key.isascii() or len(key.decode("utf-8", "replace")) >= min_chars):
                        keys.append(xxhash.xxh3_128_digest(key))
                        rows.append(row)
                        positions.append(position)
            hi, lo = np.frombuffer(b"".join(keys), "<i8").reshape(-1, 2).T
            own = batch.select([0, 1]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(hi), pa.array(lo), *own.columns, pa.array(positions, pa.int32())],
                                             ["hi", "lo", "doc_id", "body", "position"])

    return docs.select("doc_id", "body", F.col("text").cast("binary")).mapInArrow(hashes, LINES)


def repeats(lines: DataFrame, min_docs: int) -> DataFrame:
    """The lines of ``lines`` to drop: found in ``min_docs`` documents or more, and not in the one with the largest id."""

    def judge(run: pa.Table, edge: bool) -> pa.Table:
        """Judge complete runs of equal hashes; a run at the partition's edge may go on in another and stays open."""
        hi, lo = run["hi"].to_numpy(), run["lo"].to_numpy()
        doc, null = run["doc_id"].fill_null(0).to_numpy(), run["doc_id"].is_null().to_numpy()
        new_line = np.append(True, (hi[1:] != hi[:-1]) | (lo[1:] != lo[:-1]))
        new_doc = new_line | np.append(True, (doc[1:] != doc[:-1]) | (null[1:] != null[:-1]))
        line = np.cumsum(new_line) - 1
        docs = np.bincount(line, weights=new_doc)
        order = np.cumsum(new_doc)
        first = order == order[np.flatnonzero(new_line)][line]
        keep = np.ones(len(hi), bool) if edge else (docs[line] >= min_docs) & ~first
        out = run.append_column("settled", pa.array(np.full(len(hi), not edge))).append_column("opens", pa.array(new_doc))
        return out.filter(pa.array(keep))

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One pass over sorted lines; only the last line's run is held back until it ends."""
        held, edge = [], True
        for batch in batches:
            if not len(batch):
                continue
            table = pa.Table.from_batches([batch])
            hi, lo = table["hi"].to_numpy(), table["lo"].to_numpy()
            starts = np.flatnonzero((hi[1:] != hi[:-1]) | (lo[1:] != lo[:-1])) + 1
            if held and (held[-1]["hi"][-1].as_py(), held[-1]["lo"][-1].as_py()) != (hi[0], lo[0]):
                starts = np.append(0, starts)
            if not len(starts):
                held.append(table)
                continue
            # The held run ends at the first start; what follows up to the last start is complete.
            yield from judge(pa.concat_tables([*held, table[:starts[0]]]), edge).to_batches()
            yield from judge(table[starts[0]:starts[-1]], False).to_batches() if starts[-1] > starts[0] else ()
            held, edge = [table[starts[-1]:]], False
        if held:
            yield from judge(pa.concat_tables(held), True).to_batches()

    order = ["hi", "lo", F.col("doc_id").desc_nulls_last()]
    # Ranges end between documents, so even a line of all documents spreads over many tasks.
    runs = stored(lines.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(stream, RUNS), "line-runs")
    # At most two lines a partition are open, so these stay few enough to broadcast.
    whole = (runs.where("not settled").groupBy("hi", "lo")
             .agg(F.sum(F.col("opens").cast("long")).alias("docs"), F.max("doc_id").alias("last")).where(F.col("docs") >= min_docs))
    late = (runs.where("not settled").join(F.broadcast(whole), ["hi", "lo"])
            .where(~F.col("doc_id").eqNullSafe(F.col("last"))))
    return runs.where("settled").select("doc_id", "body", "position").union(late.select("doc_id", "body", "position"))


def pack_bitmap(dropped: list[int]) -> bytes:
    """Compressed bitmap with a one for every line kept; it ends soon after the last line dropped, and all behind are kept."""
    bits = np.ones(max(dropped) // 8 * 8 + 8, np.uint8)
    bits[dropped] = 0
    return zlib.compress(np.packbits(bits, bitorder="little").tobytes())


def dropped_lines(bitmap: bytes) -> set[int]:
    """Positions of the lines that a bitmap drops."""
    bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), bitorder="little")
    return set(np.flatnonzero(bits == 0).tolist())


def keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """(doc_id, body, bitmap, n_dropped) for the documents that lose lines."""
    dropped = repeats(line_hashes(docs, min_chars), min_docs)

    @F.pandas_udf("binary")
    def pack(positions: pd.Series) -> pd.Series:
        return positions.map(lambda p: pack_bitmap(list(p)))

    # Repeated rows name each position several times; a document's lines bound its list.
    lists = dropped.groupBy("doc_id", "body").agg(F.collect_set("position").alias("positions"))
    return lists.select("doc_id", "body", pack("positions").alias("bitmap"), F.size("positions").cast("long").alias("n_dropped"))


def kept_text(text: Column, bitmap: Column) -> Column:
    """The lines of ``text`` that ``bitmap`` keeps, joined by line feeds; all of them where it is null."""

    @F.pandas_udf("string")
    def keep(texts: pd.Series, bitmaps: pd.Series) -> pd.Series:
        out = []
        for text, bitmap in zip(texts, bitmaps):
            if bitmap is not None:
                gone = dropped_lines(bitmap)
                text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
            out.append(text)
        return pd.Series(out, dtype=object)

    return keep(text, bitmap)


def without_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, id_column: str = "doc_id",
                           text_column: str = "text", kept_as: str = "kept", dropped_as: str = "n_dropped") -> DataFrame:
    """``docs`` with ``kept_as``, each text without its dropped lines, and ``dropped_as``, their number.

    Lines end at line feeds; a null or empty text is one empty line. A line's key leaves out ASCII
    white space at both ends and the case of A-Z. Keys of ``min_chars`` code points or more that
    are found in ``min_docs`` ids or more stay only in the document with the largest id. Documents
    that share an id count as one; null ids are one id, smaller than all others. Columns of
    ``docs`` other than the text, which is never null here, are carried along as they are; columns
    that have the names of the results give way to them.
    """
    names = [n for n in docs.columns if n not in (kept_as, dropped_as)]
    text = F.coalesce(F.col(text_column), F.lit(""))
    packed = docs.select(F.struct(*names).alias("row"), F.col(id_column).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("body"))
    bitmaps = keep_bitmaps(packed.select("doc_id", "body", "text"), min_chars, min_docs)
    bitmaps = bitmaps.select(F.col("doc_id").alias("other_id"), F.col("body").alias("other_body"), "bitmap", "n_dropped")
    joined = packed.join(bitmaps, packed["doc_id"].eqNullSafe(bitmaps["other_id"]) & (packed["body"] == bitmaps["other_body"]), "left")
    columns = [F.col("text").alias(text_column) if n == text_column else F.col("row")[n].alias(n) for n in names]
    return joined.select(*columns, kept_text(F.col("text"), F.col("bitmap")).alias(kept_as),
                         F.coalesce(bitmaps["n_dropped"], F.lit(0).cast("long")).alias(dropped_as))
