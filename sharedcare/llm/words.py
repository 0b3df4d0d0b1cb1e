"""Words of many texts at once: numpy over the UTF-8 bytes of an Arrow string column.

A word is a run of ASCII letters, digits and non-ASCII characters; A-Z count
as a-z.  Each word gets a 64-bit hash of its bytes, so word sequences can be
compared, shingled and indexed without making a Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are worked through in pieces of about this many bytes, to bound a task's memory.
PIECE_BYTES = 1 << 19

_BASE = 0x9E6C63D0876A9A35  # any odd number; powers of it weigh the bytes of a word
_MASK = (1 << 64) - 1

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, extended when a longer text comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, PIECE_BYTES + 1)
            self.up, self.down = (_power_series(b, size) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        return self.up[:n], self.down[:n]


def _power_series(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base & _MASK, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_powers = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each output bit depends on every input bit."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pieces(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``size`` bytes.

    Yields ``(first, last, data, bounds)``: the texts ``first`` to ``last - 1``
    lie in ``data`` (bytes) at ``bounds[i]:bounds[i + 1]``.  Null texts are empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64, count=texts.offset + n + 1)[texts.offset :]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Running sums over bytes from which ``string_hashes`` takes the hash of any substring."""
    up, _ = _powers.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=total[1:])
    return total


def string_hashes(sums: np.ndarray, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """Hashes of the substrings of the given sizes at the given starts."""
    _, down = _powers.upto(len(sums))
    return mix((sums[start + size] - sums[start]) * down[start])


class Words(NamedTuple):
    """Word hashes of several texts; text ``i`` has the words ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray


def words_of(data: np.ndarray, bounds: np.ndarray) -> Words:
    """The words of the texts that lie in ``data`` at ``bounds``."""
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64))
    inside = _IS_WORD[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(string_hashes(byte_sums(_LOWER[data]), start, end - start), np.searchsorted(start, bounds))


def runs_of_words(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words, and where each text's begin.

    A text with fewer words, but not none, has one run: all its words.
    """
    n_words = np.diff(words.first)
    n_runs = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    first = np.concatenate([[0], np.cumsum(n_runs)])
    text = np.repeat(np.arange(len(n_runs)), n_runs)
    start = words.first[text] + np.arange(first[-1]) - first[text]
    stop = words.first[text + 1]
    out = np.zeros(len(start), dtype=np.uint64)
    for k in range(size):
        at = start + k
        there = at < stop
        word = words.hashes[np.minimum(at, max(len(words.hashes) - 1, 0))] if len(start) else out
        out = out * np.uint64(_BASE) + np.where(there, word, np.uint64(0))
    return mix(out), first
