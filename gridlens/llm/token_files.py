"""Token ids of a corpus as plain binary files that a training loader can map into memory.

A file holds consecutive documents in ascending order of their ids:

    "TOKENS01", bytes per token id (1 byte), number of null document ids (8), length of ids (8)
    token ids of all documents, one after another, little-endian
    Elias-Fano sequence of the documents' ends, counted in tokens
    Elias-Fano sequence of the document ids

A document's tokens lie between its predecessor's end and its own, found by two selects.
File names rise with the document ids; a table beside the files lists their sizes.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.llm.elias_fano import EliasFano
from gridlens.llm.tokens import library_encoder, packed_encoder

MAGIC = b"TOKENS01"
HEADER = struct.Struct("<8sBQQ")
#: A file is closed once it holds so many tokens.
FILE_TOKENS = 1 << 22
FILES = "name string, n_docs long, n_ids long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def file_bytes(doc_ids: list[int | None], packed: list[bytes], width: int) -> tuple[bytes, int]:
    """One file's content and its number of tokens. Null document ids come first."""
    ends = np.cumsum([len(p) // 4 for p in packed], dtype=np.int64)
    ids = np.frombuffer(b"".join(packed), "<u4").astype(f"<u{width}").tobytes()
    known = np.array([d for d in doc_ids if d is not None], np.int64)
    head = HEADER.pack(MAGIC, width, len(doc_ids) - len(known), len(ids))
    return head + ids + EliasFano.of(ends).to_bytes() + EliasFano.of(known).to_bytes(), int(ends[-1])


class TokenFile:
    """A file's content, in which documents are found by their place."""

    def __init__(self, data: bytes):
        magic, width, self.nulls, size = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.ids = np.frombuffer(data, f"<u{width}", size // width, HEADER.size)
        rest = memoryview(data)[HEADER.size + size:]
        self.ends, used = EliasFano.from_bytes(rest)
        self.known, _ = EliasFano.from_bytes(rest[used:])

    def __len__(self) -> int:
        return self.ends.size

    def bounds(self, start: int, stop: int) -> np.ndarray:
        """Where documents ``start`` to ``stop`` begin, counted in tokens, and last where they end."""
        ends = self.ends.select_many(np.arange(max(start - 1, 0), stop))
        return ends if start else np.append(0, ends)

    def doc_ids(self, start: int, stop: int) -> list[int | None]:
        nulls = min(max(self.nulls - start, 0), stop - start)
        return [None] * nulls + self.known.select_many(np.arange(start + nulls, stop) - self.nulls).tolist()


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Encode all documents, each closed by ``end_id``, into files in ``folder``; return the table of files.

    ``folder`` must be new and reachable from all executors. A null text is an empty document.
    Documents that share an id follow one another. A repeated task writes the same files again
    under the same names, each put in place by a rename.
    """
    width = 2 if max(library_encoder(tokenizer)[1], end_id + 1) <= 1 << 16 else 4
    closing = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, (store, root) = packed_encoder(tokenizer), fs.FileSystem.from_uri(folder)
        part, names, doc_ids, packed, size = TaskContext.get().partitionId(), 0, [], [], 0

        def close() -> pa.RecordBatch:
            data, n_ids = file_bytes(doc_ids, packed, width)
            name = f"tokens-{part:06d}-{names:05d}.bin"
            with store.open_output_stream(draft := f"{root}/.{name}-{uuid.uuid4().hex}") as out:
                out.write(data)
            store.move(draft, f"{root}/{name}")
            return pa.RecordBatch.from_pydict({"name": [name], "n_docs": [len(doc_ids)], "n_ids": [n_ids]})

        store.create_dir(root, recursive=True)
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for doc_id, own in zip(ids, encode(texts)):
                doc_ids.append(doc_id)
                packed.append(own + closing)
                size += len(own) // 4 + 1
                if size >= FILE_TOKENS:
                    yield close()
                    names, doc_ids, packed, size = names + 1, [], [], 0
        if doc_ids:
            yield close()

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    # The text's hash settles the order of documents that share an id, also when a task runs again.
    ordered = (rows.withColumn("tie", F.xxhash64("text")).repartitionByRange("doc_id", "tie")
               .sortWithinPartitions("doc_id", "tie").select("doc_id", "text"))
    ordered.mapInArrow(write, FILES).write.parquet(f"{folder}/files")
    return docs.sparkSession.read.schema(FILES).parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of ``folder``: its id, the tokens before it in the corpus, its token count and packed ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with store.open_input_stream(f"{root}/{name}") as file:
                    tokens = TokenFile(file.read())
                for at in range(0, len(tokens), 1000):
                    until = min(at + 1000, len(tokens))
                    bounds = tokens.bounds(at, until)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(tokens.doc_ids(at, until), pa.int64()), pa.array(bounds[:-1] + start), pa.array(np.diff(bounds)),
                        pa.array([tokens.ids[a:b].astype("<u4").tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),
                    ], ["doc_id", "start", "n_tokens", "ids"])

    files = spark.read.schema(FILES).parquet(f"{folder}/files")
    # One row per file of some million tokens: the only ordering of the whole corpus is over these.
    before = F.sum("n_ids").over(Window.orderBy("name").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("name", F.coalesce(before, F.lit(0)).alias("start"))
    # As many tasks as files; without a number, the few small rows would all be merged into one.
    return placed.repartition(max(files.count(), 1), "name").mapInArrow(read, DOCUMENTS)
