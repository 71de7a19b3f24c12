"""Encode whole texts through a memory of the stretches between blanks.

Tokenizers that drop white space never let a token span a blank, so the ids of a text are
those of its stretches in order. Words recur, and each is encoded once for many uses.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

#: Stretches remembered by a Python worker; a full memory is emptied.
REMEMBERED = 3 << 18
#: Characters split at a time, so that a batch of long texts never stands in memory as words.
SLICE_CHARS = 1 << 20


def slices(texts: Iterable[str]) -> Iterator[list[str]]:
    """Consecutive runs of texts of about ``SLICE_CHARS`` characters; a longer text makes a run of its own."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= SLICE_CHARS:
            yield run
            run, size = [], 0
    if run:
        yield run


class ChunkMemory:
    """Texts to packed ids (little-endian unsigned 32-bit), given a function that encodes stretches without blanks."""

    def __init__(self, encode_chunks: Callable[[list[str]], list[bytes]]):
        self.encode_chunks = encode_chunks
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Packed ids of each text, in order."""
        for run in slices(texts):
            split = [t.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") for t in run]
            if len(self.known) > REMEMBERED:
                self.known.clear()
            new = list(set().union(*split).difference(self.known))
            self.known.update(zip(new, self.encode_chunks(new)))
            for chunks in split:
                yield b"".join(map(self.known.__getitem__, chunks))
