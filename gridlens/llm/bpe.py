"""Byte-pair encoding and decoding with a published vocabulary file.

Words are held as contiguous arrays: the parts of a word, and beside them the merge rank of
every adjacent pair. The smallest rank is found by a scan, the boundary between its two
parts is deleted, and only the ranks next to it are refreshed. Words are a few bytes long,
so scanning beats keeping a queue, and many words of like length take each step together.
Long runs of letters use a heap.

Token ids travel as one binary value per text, little-endian unsigned 32-bit integers,
which Spark can hash, count (``length / 4``) and write without unpacking.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.llm.chunks import ChunkMemory

NO_MERGE = np.int32(1 << 30)
#: Words of more bytes than this are merged with a heap instead of scans.
SCAN_LIMIT = 64
#: Words merged together, which bounds the size of the arrays.
WORDS_AT_ONCE = 1 << 14
#: Texts converted together where a pass makes ids and texts at once.
TEXTS_AT_ONCE = 256
#: Marks that often follow a word and are words of their own, whatever stands before them.
MARKS = frozenset(".,;:!?")


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte: itself where it is visible, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class WordPieces:
    """A vocabulary of merges with word ends, read from a tokenizer's JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, steps = spec["model"], [s["type"] for s in spec["normalizer"]["normalizers"]]
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        if model["type"] != "BPE" or steps != ["NFC", "Replace", "Lowercase"] or not split.get("invert"):
            raise ValueError(f"{path}: only lower-casing BPE vocabularies with word ends are supported")
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = special
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.word_split = regex.compile(split["pattern"]["Regex"])
        self.texts = {i: t for t, i in (vocab | special).items()}
        alphabet = byte_alphabet()
        self.inner = np.array([vocab[c] for c in alphabet], np.int64)
        self.last = np.array([vocab[c + end] for c in alphabet], np.int64)
        pairs = [p.split(" ") if isinstance(p, str) else p for p in model["merges"]]
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.order]
        self.memory = ChunkMemory(self.encode_chunks)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of parts, ``NO_MERGE`` where the vocabulary has none; -1 stands for no part."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (right >= 0), self.order[at], NO_MERGE)

    def merge_by_scan(self, parts: np.ndarray) -> np.ndarray:
        """Merge the parts of many words, one row each, padded with -1: smallest rank first, leftmost of equals."""
        done = np.full_like(parts, -1)
        rows, column = np.arange(len(parts)), np.arange(parts.shape[1])
        ranks = np.full(parts.shape, NO_MERGE)
        ranks[:, :-1] = self.ranks(parts[:, :-1], parts[:, 1:])
        while len(rows):
            at = ranks.argmin(1)
            lowest = ranks[np.arange(len(at)), at]
            if not (going := lowest < NO_MERGE).all():
                done[rows[~going]] = parts[~going]
                rows, parts, ranks, at, lowest = (x[going] for x in (rows, parts, ranks, at, lowest))
                if not len(rows):
                    break
            each = np.arange(len(rows))
            # Without the boundary after ``at``, all that follows moves one place to the left.
            moved = np.minimum(column + (column > at[:, None]), len(column) - 1)
            parts, ranks = np.take_along_axis(parts, moved, 1), np.take_along_axis(ranks, moved, 1)
            parts[:, -1], ranks[:, -1] = -1, NO_MERGE
            parts[each, at] = self.merged[lowest]
            ranks[each, at] = self.ranks(parts[each, at], parts[each, np.minimum(at + 1, len(column) - 1)])
            inside = at > 0
            each, before = each[inside], at[inside] - 1
            ranks[each, before] = self.ranks(parts[each, before], parts[each, before + 1])
        return done

    def merge_by_heap(self, parts: list[int]) -> list[int]:
        """The same merges for a run of letters too long to scan at every step."""
        n = len(parts)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        first = self.ranks(np.array(parts[:-1], np.int64), np.array(parts[1:], np.int64))
        queue = [(int(first[i]), int(i), parts[i], parts[i + 1]) for i in np.flatnonzero(first < NO_MERGE)]
        heapq.heapify(queue)
        while queue:
            rank, i, left, right = heapq.heappop(queue)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue
            parts[i], parts[j] = int(self.merged[rank]), -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n:
                    rank = int(self.ranks(np.int64(parts[a]), np.int64(parts[b])))
                    if rank < NO_MERGE:
                        heapq.heappush(queue, (rank, a, parts[a], parts[b]))
        return [p for p in parts if p >= 0]

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Packed ids of each word."""
        found, short = {}, []
        for word in words:
            data = word.encode("utf-8", "replace")
            if len(data) <= SCAN_LIMIT:
                short.append((len(data), data, word))
            else:
                parts = [*self.inner[list(data[:-1])].tolist(), int(self.last[data[-1]])]
                found[word] = np.array(self.merge_by_heap(parts), "<u4").tobytes()
        short.sort()
        for start in range(0, len(short), WORDS_AT_ONCE):
            block = short[start:start + WORDS_AT_ONCE]
            width = block[-1][0]
            raw = np.frombuffer(b"".join(d.ljust(width, b"\0") for _, d, _ in block), np.uint8).reshape(-1, width)
            sizes = np.array([n for n, _, _ in block])
            parts = np.where(np.arange(width) < sizes[:, None], self.inner[raw], -1)
            each = np.arange(len(block))
            parts[each, sizes - 1] = self.last[raw[each, sizes - 1]]
            merged = self.merge_by_scan(parts)
            ends = 4 * (merged >= 0).sum(1)
            packed, row = merged.astype("<u4").tobytes(), 4 * width
            for i, (_, _, word) in enumerate(block):
                found[word] = packed[i * row:i * row + ends[i]]
        return found

    def words_of(self, plain: str) -> list[str]:
        """The words of a lower-cased text without blanks; letters, with a mark behind them or not, need no pattern."""
        if plain.isalpha():
            return [plain]
        if plain[-1:] in MARKS and plain[:-1].isalpha():
            return [plain[:-1], plain[-1]]
        return self.word_split.findall(plain)

    def encode_special(self, chunk: str) -> bytes:
        """Packed ids of a text without blanks that holds special tokens."""
        pieces = self.special_split.split(chunk)
        return b"".join(np.array([self.special[p]], "<u4").tobytes() if p in self.special
                        else self.encode_chunks([p])[0] for p in pieces)

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Packed ids of texts without blanks: special tokens as they stand, the rest lower-cased and split into words."""
        # A capital sigma has one small form here, wherever it stands in the word.
        plain = unicodedata.normalize("NFC", "\n".join(chunks)).replace("Σ", "σ").lower().split("\n")
        split = list(map(self.words_of, plain))
        ids = self.encode_words(set().union(*split))
        packed = [ids[own[0]] if len(own) == 1 else b"".join(map(ids.__getitem__, own)) for own in split]
        if self.special_split and self.special_split.search("\n".join(chunks)):
            for i, chunk in enumerate(chunks):
                if self.special_split.search(chunk):
                    packed[i] = self.encode_special(chunk)
        return packed

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of whole texts."""
        return list(self.memory.encode(texts))

    def decode(self, ids: bytes) -> str:
        """The tokens' texts joined by blanks, word ends included; ids outside the vocabulary are left out."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        try:
            return " ".join(map(self.texts.__getitem__, numbers))
        except KeyError:
            return " ".join(self.texts[i] for i in numbers if i in self.texts)


@lru_cache(maxsize=2)
def word_pieces(path: str) -> WordPieces:
    """The vocabulary at ``path``, read once per Python worker."""
    return WordPieces(path)


def encode_text(text: Column, tokenizer: str) -> Column:
    """Token ids of a text column as packed binary; null and empty texts have none (an empty value)."""

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = word_pieces(tokenizer)
        for texts in batches:
            yield pd.Series(pieces.encode(texts), dtype=object)

    return encode(F.coalesce(text, F.lit("")))


def decode_ids(ids: Column, tokenizer: str) -> Column:
    """Text of packed token ids, special tokens kept; null ids give an empty text."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = word_pieces(tokenizer)
        for packed in batches:
            yield pd.Series([pieces.decode(i) for i in packed], dtype=object)

    return decode(F.coalesce(ids, F.lit(b"")))


def round_trip(docs: DataFrame, tokenizer: str, carried: Sequence[str] = ("doc_id",), text_column: str = "text") -> DataFrame:
    """The ``carried`` columns of every document with its ``ids`` and the text ``decoded`` from them.

    Both steps run in one pass over the texts, a few hundred at a time, so that a Python worker holds
    one vocabulary and few texts. Null and empty texts have no ids and decode to an empty text.
    ``carried`` must not name a column ``ids`` or ``decoded``.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = word_pieces(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                few = batch.slice(at, TEXTS_AT_ONCE)
                ids = pieces.encode(few.column(len(carried)).to_pylist())
                yield pa.RecordBatch.from_arrays([*few.columns[:-1], pa.array(ids, pa.binary()), pa.array(map(pieces.decode, ids), pa.string())],
                                                 [*carried, "ids", "decoded"])

    rows = docs.select(*carried, F.coalesce(F.col(text_column), F.lit("")).alias("decoded"))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())])
    return rows.mapInArrow(convert, schema)
