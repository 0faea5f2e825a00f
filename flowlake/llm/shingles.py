"""Word shingles and MinHash samples of whole Arrow batches, as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Words in a shingle.
SHINGLE_WORDS = 5

_RANDOM = np.random.default_rng(20)
#: A random number for each byte; capital letters share that of their small ones, white space has none.
_BYTE = _RANDOM.integers(0, 1 << 64, 256, np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: An odd number has an inverse modulo 2^64, by which a word's place in the text cancels out.
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: Odd multipliers that give a word another weight at each place of a shingle.
_PLACE = _RANDOM.integers(0, 1 << 64, SHINGLE_WORDS, np.uint64) | np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Every bit of a 64-bit value spread over all bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


class Powers:
    """The powers of the base and of its inverse, as many as the longest text has needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 17)
            self.up, self.down = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base)]))
                                  for base in (_BASE, _INVERSE))
        return self.up, self.down


def word_hashes(text: np.ndarray, powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """(hash, first byte) of each word in the UTF-8 bytes ``text``.

    Words are stretches without ASCII white space, and A-Z counts as a-z. A
    word's hash is a polynomial in its bytes, taken from running sums, so the
    cost is a few array operations whatever the number of words.
    """
    solid = np.concatenate([[False], ~_SPACE[text], [False]])
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = powers.upto(len(text) + 1)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_BYTE[text] * up[:len(text)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)), starts


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each shingle in text order; fewer words than a shingle has make one."""
    size = min(len(words), SHINGLE_WORDS)
    if not size:
        return words
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total += words[i:i + n] * _PLACE[i]
    return mixed(total)


def texts_of(column: pa.Array) -> Iterator[np.ndarray]:
    """The word hashes of each text in a column, nulls and empty texts included, in order."""
    powers = Powers()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    for start, end in zip(offsets[:-1], offsets[1:]):
        yield word_hashes(data[start:end], powers)[0]


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    if len(values) < 2:
        return values
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])]


class MinHash:
    """``samples`` independent orders of 32-bit values; a set's sample is its first value in each."""

    #: Values that are permuted at a time, so that the work fits the CPU's caches.
    BLOCK = 128

    def __init__(self, samples: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.flip = rng.integers(0, 1 << 32, samples, np.uint32)
        self.factor = rng.integers(0, 1 << 32, samples, np.uint32) | np.uint32(1)

    def places(self, values: np.ndarray) -> np.ndarray:
        """The place of each value in every order: (values, samples)."""
        placed = np.bitwise_xor((values >> np.uint64(32)).astype(np.uint32)[:, None], self.flip)
        placed *= self.factor
        return placed

    def sample(self, values: np.ndarray) -> np.ndarray:
        """The smallest place in every order, for a set that isn't empty."""
        least = self.places(values[:self.BLOCK]).min(axis=0)
        for start in range(self.BLOCK, len(values), self.BLOCK):
            np.minimum(least, self.places(values[start:start + self.BLOCK]).min(axis=0), out=least)
        return least

    def part_samples(self, values: np.ndarray, step: int) -> np.ndarray:
        """The sample of every ``step`` values in turn; the last part may be shorter."""
        return np.minimum.reduceat(self.places(values), np.arange(0, len(values), step), axis=0)
