"""Words of many texts at once, as numpy arrays over an Arrow string column.

The operators that look at every word of a corpus work on whole Arrow batches.
A batch is cut into blocks of whole texts (``blocks``), and a block's words are
found and hashed with a fixed number of array operations, whatever the number
of texts or words in it.

A word is a run of bytes other than space and the control characters 9 to 13;
A-Z are lower-cased before hashing.  Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The arrays of a block take up to forty times its bytes, in each Python worker.
BLOCK_BYTES = 1_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

# Letters, digits and upper-case letters stand for their class; other bytes for themselves.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[97:123] = _SHAPE[128:] = ord("a")
_SHAPE[65:91] = ord("A")
_SHAPE[48:58] = ord("9")

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest block seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            size = max(n + 1, min(2 * n, BLOCK_BYTES + 1))
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


_POWERS = _Powers()


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes ``data[start:end]`` of every span."""
    up, down = _POWERS.upto(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of a block of texts, in order.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``starts`` and
    ``ends`` are byte positions in ``data`` (lower-cased) and ``raw``.
    """

    raw: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.first) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.texts), self.counts())

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def prefix_hashes(self, length: int) -> np.ndarray:
        """Hashes of the words' first ``length`` bytes; of whole words where they are shorter."""
        return span_hashes(self.data, self.starts, np.minimum(self.ends, self.starts + length))

    def shapes(self) -> np.ndarray:
        """Hashes of the words' shapes: character classes with repeats collapsed (``Then,`` is ``Aa,``)."""
        kind = _SHAPE[self.raw]
        keep = np.ones(len(kind), dtype=bool)
        keep[1:] = kind[1:] != kind[:-1]
        keep[self.starts] = True
        at = np.zeros(len(kind) + 1, dtype=np.int64)
        np.cumsum(keep, out=at[1:])
        return span_hashes(kind[keep], at[self.starts], at[self.ends])


def words_of(texts: pa.Array) -> Words:
    """The words of every text of an Arrow string array."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    raw = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]] if size else np.zeros(0, dtype=np.uint8)
    offsets = offsets - offsets[0]
    inside = np.zeros(size + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[raw]
    edge = np.zeros(size + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    return Words(raw, _LOWER[raw], offsets, starts, ends, np.searchsorted(starts, offsets))


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut an array into slices of whole texts of about ``size`` bytes, with each slice's position."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    lengths = np.nan_to_num(np.asarray(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.float64))
    block = (np.cumsum(lengths) // size).astype(np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield a, texts.slice(a, b - a)


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of runs of the given lengths, one after another."""
    total = int(counts.sum())
    out = np.arange(total, dtype=np.int64)
    return out + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of distinct ``size``-word shingles, as sorted 64-bit hashes.

    A text with fewer words has its whole sequence as its only shingle; one
    without words has none.  Returns the hashes of all texts and the offsets
    of each text's part.
    """
    h = words.hashes()
    n = words.counts()
    runs = np.where(n >= size, n - size + 1, (n > 0).astype(np.int64))
    at = ragged(words.first[:-1], runs)
    text = np.repeat(np.arange(words.texts), runs)
    length = np.minimum(n, size)[text]
    total = np.zeros(len(at), dtype=np.uint64)
    padded = np.concatenate([h, np.zeros(size, dtype=np.uint64)])
    for k in range(size):
        total = mixed(total * np.uint64(3) + np.where(k < length, padded[at + k], np.uint64(0)) + np.uint64(k + 1))
    order = np.lexsort((total, text))
    total, text = total[order], text[order]
    new = np.ones(len(total), dtype=bool)
    new[1:] = (total[1:] != total[:-1]) | (text[1:] != text[:-1])
    return total[new], np.searchsorted(text[new], np.arange(words.texts + 1))
