"""Countable properties of a text: words, symbols, repeated lines and repeated phrases."""

from __future__ import annotations

import re

import numpy as np

SYMBOLS = re.compile(r"[#*$%&|<>]")
PHRASE = 3


def repeated_words(words: list[bytes]) -> int:
    """How many words stand in a three-word window that occurs at least twice in the text."""
    if len(words) <= PHRASE:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    base = len(number)
    pairs = np.unique(ids[:-1] * base + ids[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * base + ids[2:], return_inverse=True, return_counts=True)
    starts = times[window] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(PHRASE):
        covered[shift : len(words) - PHRASE + 1 + shift] |= starts
    return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    """Lines holding a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\n\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated phrases.

    Words are runs of anything but ASCII white space. A missing text counts as empty.
    """
    if not text:
        return 0, 0, 0, 0, 0
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    space = sum(text.count(c) for c in " \t\n\r\x0b\x0c")
    return len(words), len(text) - space, len(SYMBOLS.findall(text)), repeated_lines(raw), repeated_words(words)
