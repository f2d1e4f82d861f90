"""Word and word-shingle hashes of whole Arrow text columns, computed with NumPy on the UTF-8 bytes.

A word is a run of letters, digits and non-ASCII characters; A-Z and a-z count as equal. Hashes
depend on the text alone, so they agree between tasks, machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer text is a piece of its own.
PIECE_BYTES = 1 << 18

SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes (an invertible finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random odd value for each byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)


def _word_values() -> np.ndarray:
    """Values of the bytes of words, equal for A-Z and a-z; 0 for all other bytes."""
    values = BYTE_VALUES.copy()
    word = np.zeros(256, dtype=bool)
    for first, last in (("0", "9"), ("A", "Z"), ("a", "z")):
        word[ord(first) : ord(last) + 1] = True
    word[128:] = True
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return np.where(word, values, np.uint64(0))


_WORD_VALUES = _word_values()


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown when a longer piece comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cuts a string column into runs of whole texts of about ``limit`` bytes.

    Yields first row, end row, the bytes of these rows and each row's start in them (one more
    entry marks the end). Null texts are empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        end = min(end, n)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def run_hashes(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each run ``first`` to ``end`` of a list of 64-bit values, wherever it stands."""
    up, down = _POWERS.upto(len(values))
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up, out=total[1:])
    return mix((total[end] - total[first]) * down[first])


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts in ``data``, and where each text's words start in that list."""
    n = len(data)
    if not n:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(starts), dtype=np.int64)
    values = _WORD_VALUES[data]
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = values != 0
    cut = np.zeros(n + 1, dtype=bool)
    cut[starts] = True
    first = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    last = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return run_hashes(values, first, last), np.searchsorted(first, starts)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within each text, and each text's bounds in that list.

    A text of fewer words has one shingle, made of all its words; a text without words has none.
    """
    counts = np.diff(bounds)
    n = len(words)
    if not n:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(bounds), dtype=np.int64)
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    total = np.zeros(n, dtype=np.uint64)
    left = np.repeat(bounds[1:], counts) - np.arange(n)  # words from here to the text's end
    for k in range(size):
        total = total * np.uint64(_BASE) + np.where(left > k, padded[k : n + k], np.uint64(0))
    keep = left >= size
    keep[bounds[:-1][(counts > 0) & (counts < size)]] = True
    return mix(total[keep]), np.concatenate([[0], np.cumsum(keep)])[bounds]
