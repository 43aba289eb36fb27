"""Hashed byte features of texts and linear models on them, computed batch by batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Runs of three bytes are counted in this many hashed dimensions.
DIMENSIONS = 4096

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text starts and ends in them (null: empty)."""
    column = column.cast(pa.large_string()) if not pa.types.is_large_string(column.type) else column
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8), offsets


def features(data: np.ndarray) -> np.ndarray:
    """A text's unit feature vector: roots of its hashed three-byte counts, regardless of case.

    A text of fewer than three bytes has no features.
    """
    if len(data) < 3:
        return np.zeros(DIMENSIONS, dtype=np.float32)
    low = _LOWER[data]
    # capitals of the Latin-1 block are 0x20 below their small letters, after the byte 0xC3
    low[1:][(data[:-1] == 0xC3) & (data[1:] < 0x9F)] += 32
    wide = low.astype(np.uint32)
    mixed = (wide[:-2] * 0x9E3779B1) ^ (wide[1:-1] * 0x85EBCA77) ^ (wide[2:] * 0xC2B2AE3D)
    counts = np.bincount((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(20), minlength=DIMENSIONS)
    vector = np.sqrt(counts.astype(np.float32))
    return vector / np.sqrt(np.float32(len(wide) - 2))


def each_text(batch: pa.RecordBatch, name: str = "text") -> Iterator[np.ndarray]:
    """The bytes of each text of a batch."""
    data, ends = text_bytes(batch.column(name))
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
        yield data[start:end]


def linear_margin(x: np.ndarray, y: np.ndarray, rounds: int = 12, cost: float = 10.0) -> np.ndarray:
    """Weights of a linear support vector machine for labels +1 and -1, by dual coordinate descent."""
    weights, alpha = np.zeros(x.shape[1], dtype=np.float64), np.zeros(len(x))
    square = np.einsum("ij,ij->i", x, x) + 1e-9
    order = np.random.default_rng(0)
    balance = cost * len(y) / (2 * np.where(y > 0, (y > 0).sum(), (y < 0).sum()))
    for _ in range(rounds):
        for i in order.permutation(len(x)):
            gradient = y[i] * (x[i] @ weights) - 1
            new = min(max(alpha[i] - gradient / square[i], 0.0), balance[i])
            weights += (new - alpha[i]) * y[i] * x[i]
            alpha[i] = new
    return weights
