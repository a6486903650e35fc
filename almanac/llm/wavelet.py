"""A wavelet matrix over token ids: succinct bit planes with rank and select.

The ids of a shard are stored as one bit plane per binary digit, from the
highest. After each plane the ids are parted by that digit, zeros first, both
halves in their old order. Each plane keeps the number of ones before every
512th bit, so one rank costs a lookup and at most eight words. Access,
counting and occurrence lookup then take a step per plane, whatever the
length of the shard.
"""

from __future__ import annotations

import struct

import numpy as np

HEADER = struct.Struct("<4sIQ")
MAGIC = b"WVM1"
BLOCK = 512


class WaveletMatrix:
    """Ids below ``2**width``, from :meth:`build` or from the bytes that :meth:`to_bytes` gave."""

    def __init__(self, n: int, planes: list[np.ndarray], ranks: list[np.ndarray]):
        self.n, self.planes, self.ranks = n, planes, ranks
        self.width = len(planes)
        self.zeros = [n - int(r[-1]) for r in ranks]

    @classmethod
    def build(cls, ids: np.ndarray, width: int) -> WaveletMatrix:
        ids = np.asarray(ids, np.uint16 if width <= 16 else np.uint32)
        planes, ranks = [], []
        for digit in reversed(range(width)):
            ones = (ids >> digit & 1).astype(bool)
            padded = np.zeros(-(-len(ids) // BLOCK) * BLOCK, bool)
            padded[: len(ids)] = ones
            words = np.packbits(padded, bitorder="little").view("<u8")
            counts = np.bitwise_count(words).reshape(-1, BLOCK // 64).sum(axis=1, dtype=np.int64)
            planes.append(words)
            ranks.append(np.concatenate([[0], np.cumsum(counts)]).astype("<u4"))
            ids = np.concatenate([ids.take(np.flatnonzero(~ones)), ids.take(np.flatnonzero(ones))])
        return cls(len(ids), planes, ranks)

    def to_bytes(self) -> bytes:
        parts = [HEADER.pack(MAGIC, self.width, self.n)]
        for plane, rank in zip(self.planes, self.ranks, strict=True):
            parts += [plane.tobytes(), rank.tobytes()]
        return b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        magic, width, n = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a wavelet matrix")
        blocks, at = -(-n // BLOCK), HEADER.size
        planes, ranks = [], []
        for _ in range(width):
            planes.append(np.frombuffer(data, "<u8", blocks * BLOCK // 64, at))
            at += blocks * BLOCK // 8
            ranks.append(np.frombuffer(data, "<u4", blocks + 1, at))
            at += 4 * (blocks + 1)
        return cls(n, planes, ranks)

    def _ones(self, level: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        block, rest = divmod(end, BLOCK)
        found = int(self.ranks[level][block])
        if rest:
            first = block * BLOCK // 64
            words, bits = divmod(rest, 64)
            found += int(np.bitwise_count(self.planes[level][first : first + words]).sum())
            if bits:
                found += (int(self.planes[level][first + words]) & (1 << bits) - 1).bit_count()
        return found

    def _find(self, level: int, nth: int, one: bool) -> int:
        """The position of the ``nth`` (from 0) one or zero of a plane."""
        ranks = self.ranks[level].astype(np.int64)
        if not one:
            ranks = np.arange(len(ranks)) * BLOCK - ranks
        block = int(np.searchsorted(ranks, nth, "right")) - 1
        words = self.planes[level][block * BLOCK // 64 : (block + 1) * BLOCK // 64]
        bits = np.unpackbits(words.view(np.uint8), bitorder="little").astype(bool)
        return block * BLOCK + int(np.flatnonzero(bits == one)[nth - int(ranks[block])])

    def access(self, position: int) -> int:
        """The id at ``position``."""
        if not 0 <= position < self.n:
            raise IndexError(position)
        found = 0
        for level in range(self.width):
            bit = int(self.planes[level][position // 64]) >> position % 64 & 1
            ones = self._ones(level, position)
            position = self.zeros[level] + ones if bit else position - ones
            found = found << 1 | bit
        return found

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` between two positions lie after the last plane."""
        for level in range(self.width):
            low, high = self._ones(level, start), self._ones(level, end)
            if token >> self.width - 1 - level & 1:
                start, end = self.zeros[level] + low, self.zeros[level] + high
            else:
                start, end = start - low, end - high
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` occurs from ``start`` up to ``end``."""
        if token >> self.width:
            return 0
        first, last = self._range(token, start, self.n if end is None else end)
        return last - first

    def occurrence(self, token: int, nth: int) -> int:
        """The position of the ``nth`` (from 0) occurrence of ``token``."""
        if not 0 <= nth < self.count(token):
            raise IndexError(nth)
        position = self._range(token, 0, self.n)[0] + nth
        for level in reversed(range(self.width)):
            one = bool(token >> self.width - 1 - level & 1)
            position = self._find(level, position - self.zeros[level] if one else position, one)
        return position

    def ids(self) -> np.ndarray:
        """All ids in order: the partings undone from the last plane to the first."""
        found = np.zeros(self.n, np.uint16 if self.width <= 16 else np.uint32)
        for level in reversed(range(self.width)):
            ones = np.unpackbits(self.planes[level].view(np.uint8), bitorder="little", count=self.n).astype(bool)
            before = np.empty_like(found)
            before[np.flatnonzero(~ones)] = found[: self.zeros[level]]
            before[np.flatnonzero(ones)] = found[self.zeros[level] :] | found.dtype.type(1 << self.width - 1 - level)
            found = before
        return found
