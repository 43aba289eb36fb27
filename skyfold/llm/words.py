"""Words of many texts at once: where they stand in the bytes, 64-bit hashes and counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyfold.llm.features import text_bytes

#: Texts are worked on in stretches of about this many bytes, which bounds the memory.
STRETCH = 2 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, dtype=np.uint64)


def stretches(texts: pa.Array, breaks: np.ndarray) -> Iterator[np.ndarray]:
    """The bytes of consecutive texts, a line feed after each, cut only behind bytes that ``breaks`` marks.

    Nulls are empty texts.  A line feed must be a break.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    data, ends = text_bytes(pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())))
    data = data[ends[0] : ends[-1]] if len(texts) else data[:0]
    start = 0
    while start < len(data):
        end = start + STRETCH
        while end < len(data):
            at = np.flatnonzero(breaks[data[end - STRETCH : end]])
            if len(at):
                end += int(at[-1]) + 1 - STRETCH
                break
            end += STRETCH
        yield data[start:end]
        start = end


def word_places(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes that ``inside`` marks."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).view(np.int8)))
    return edges[::2], edges[1::2]


def scatter(x: np.ndarray) -> np.ndarray:
    """A permutation of 64-bit numbers that mixes all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, inside: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, whatever the case of its letters A to Z."""
    global _powers
    if not len(start):
        return np.zeros(0, np.uint64)
    length = end - start
    if len(_powers) < length.max():
        steps = np.full(2 * int(length.max()), _BASE)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    first = np.cumsum(length) - length
    place = np.arange(int(length.sum())) - np.repeat(first, length)
    return scatter(np.add.reduceat(_BYTE_VALUES[LOWER[data[inside]]] * _powers[place], first))


def distinct_words(
    data: np.ndarray, hashes: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Hash, number and text (letters A to Z in lower case) of each distinct word."""
    found, at, n = np.unique(hashes, return_index=True, return_counts=True)
    text = LOWER[data].tobytes()
    words = [text[a:b] for a, b in zip(start[at].tolist(), end[at].tolist())]
    return found, n, pa.array(words, pa.binary()).cast(pa.string())
