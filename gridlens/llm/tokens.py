"""Whole texts to token ids with the library that a vocabulary file was made for."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np

from gridlens.llm.chunks import ChunkMemory, slices

Encoder = Callable[[Iterable[str]], Iterator[bytes]]


def library_encoder(path: str) -> tuple[Callable[[list[str]], list[list[int]]], int]:
    """A function from texts to ids, and the vocabulary's size. ``.model`` files are read by sentencepiece, others by tokenizers."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: model.encode(texts, num_threads=1) if texts else [], model.vocab_size()
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    return encode, tokenizer.get_vocab_size()


def ignores_blanks(path: str) -> bool:
    """Whether white space only separates words for this vocabulary and gives no tokens itself."""
    encode, _ = library_encoder(path)
    left, right, blank, both = encode(["one", "two", " \n\t", "  one \n two "])
    return not blank and both == left + right


@lru_cache(maxsize=2)
def packed_encoder(path: str) -> Encoder:
    """Texts to ids packed as little-endian unsigned 32-bit integers; no begin, end or other added tokens.

    Vocabularies that ignore blanks encode each distinct stretch between blanks once.
    """
    encode, _ = library_encoder(path)
    pack = lambda texts: [np.array(ids, "<u4").tobytes() for ids in encode(texts)]
    if ignores_blanks(path):
        return ChunkMemory(pack).encode
    return lambda texts: (ids for run in slices(texts) for ids in pack(run))
