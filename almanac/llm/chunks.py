"""Token ids of whole texts from a bounded memory of their chunks.

Byte-pair tokenizers first cut a text into pre-tokens. None of the patterns
used here lets a pre-token run on from a visible character into white space,
nor from a letter or digit into a comma or full stop, so a text can be cut at
each such place and its chunks encoded one by one: joined, their ids are the
ids of the whole text. Most chunks of a large collection are repeats, which
this module encodes once per worker.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from itertools import filterfalse

CHUNKS = re.compile(r"\s*\S+|\s+")
WORDS = re.compile(r"\s*[^\s.,]+|\s*[.,]\S*|\s+")
# A mark before a comma or full stop can share a pre-token with it.
MARKS = re.compile(r"[.,](?<=(?:[^\s\w]|_)[.,])")
# Characters that Python counts as white space and a tokenizer might not.
OTHER_SPACE = re.compile(r"[^\S \t\n\r]")


def chunks(text: str) -> list[str]:
    """Cuts ``text`` where no pre-token can run on; the parts join to ``text``."""
    if OTHER_SPACE.search(text):
        return [text]
    return (CHUNKS if MARKS.search(text) else WORDS).findall(text)


class ChunkMemory(dict):
    """Chunk to its ids as little-endian unsigned 32-bit integers, for the latest ``limit`` chunks."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], limit: int = 1_000_000, longest: int = 64):
        super().__init__()
        self.encode, self.limit, self.longest = encode, limit, longest

    def texts(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text; a missing text counts as empty."""
        return [self.ids(text) if text else b"" for text in texts]

    def ids(self, text: str) -> bytes:
        parts = chunks(text)
        new = set(filterfalse(self.__contains__, parts))
        if len(self) + len(new) > self.limit:
            self.clear()
            new = set(parts)
        if new:
            new = list(new)
            self.update(zip(new, self.encode(new), strict=True))
        ids = b"".join(map(self.__getitem__, parts))
        for chunk in new:
            if len(chunk) > self.longest:
                del self[chunk]
        return ids
