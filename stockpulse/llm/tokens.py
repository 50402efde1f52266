"""Vectorised tokens: cut and hash the words of a whole Arrow batch of texts in NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
#: Bytes of text cut at a time. A longer text is still taken whole.
CHUNK = 1 << 20

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_NAME = np.isin(np.arange(256), [*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz_", *range(0x80, 0x100)])
#: Byte classes for tokens that are maximal runs of one class; class 0 separates.
WORDS = np.where(_SPACE, 0, 1).astype(np.uint8)
WORDS_AND_MARKS = np.where(_SPACE, 0, np.where(_NAME, 1, 2)).astype(np.uint8)
#: A-Z to a-z, other bytes as they are.
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


class Tokens(NamedTuple):
    """Tokens of several texts in reading order: the text's position, and a 64-bit hash of the token."""

    text: np.ndarray
    hash: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Hashes with every bit depending on every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def pieces(texts: pa.Array, size: int = CHUNK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, UTF-8 bytes, text starts and end) for runs of rows that hold about ``size`` bytes; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


def tokens(data: np.ndarray, starts: np.ndarray, classes: np.ndarray = WORDS, lower: bool = False) -> Tokens:
    """The tokens of texts that lie end to end in ``data``, text ``i`` from ``starts[i]`` to ``starts[i + 1]``."""
    if not len(data):
        return Tokens(np.zeros(0, np.int64), np.zeros(0, np.uint64))
    kind = classes[data]
    cut = np.empty(len(data) + 1, bool)
    cut[0] = cut[-1] = True
    cut[1:-1] = kind[1:] != kind[:-1]
    cut[starts] = True
    edge = np.flatnonzero(cut)
    word = kind[edge[:-1]] != 0
    first, last = edge[:-1][word], edge[1:][word]
    up, down = _powers(1 << max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.multiply(up[: len(data)], (LOWER[data] if lower else data) + np.uint16(1), out=sums[1:])
    np.cumsum(sums, out=sums)
    return Tokens(np.searchsorted(starts, first, side="right") - 1, mixed((sums[last] - sums[first]) * down[first]))


def ids_by_word(words: pa.ListArray, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
    """The ids of each text from the ids of its words; ``encode`` gets every distinct word of the batch once.

    It returns the ids of its words end to end, and the number of ids of each word.
    """
    flat = words.flatten().dictionary_encode()
    ids, counts = encode(flat.dictionary.to_pylist())
    begin = np.cumsum(counts) - counts
    word = flat.indices.to_numpy(zero_copy_only=False)
    count = counts[word]
    end = np.concatenate([[0], np.cumsum(count)])
    offsets = words.offsets.to_numpy()
    for a, b in zip(offsets[:-1] - offsets[0], offsets[1:] - offsets[0], strict=True):
        yield ids[np.repeat(begin[word[a:b]] - (end[a:b] - end[a]), count[a:b]) + np.arange(end[b] - end[a])]
