"""Words, lines and their hashes for whole batches of texts, with numpy.

Python loops over words would dominate every job that looks at each word of a
corpus.  Here the UTF-8 bytes of many texts are handled at once: a prefix sum
of ``value(byte) * P^i`` modulo 2^64 gives the hash of any byte range from its
two ends, since ``P`` is odd and so has an inverse.  Some regular strings collide
under every such sum, so a second sum modulo the prime 2^31 - 1 goes into each
hash as well.  Equal byte ranges have equal hashes; different ones collide with a
chance of about 2^-50, and of 2^-31 for those regular strings.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
# Texts are handled in slices of about this many bytes, to bound memory.
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_VALUES = np.random.default_rng(20_071).integers(1, 2**64, 256, dtype=np.uint64)
_IS_SPACE = np.isin(np.arange(256), SPACES)
_PRIME = 2**31 - 1
_PRIME_BASE = 0x2545F491
_PRIME_VALUES = _VALUES >> np.uint64(34)
_powers: list[np.ndarray] = []


def _fold(values: np.ndarray) -> np.ndarray:
    """Values below 2^62 reduced to at most 2^31, equal modulo the prime."""
    for _ in range(2):
        values = (values & np.uint64(_PRIME)) + (values >> np.uint64(31))
    return values


def _power_table(base: int, size: int, modulus: int) -> np.ndarray:
    """``base^i`` for ``i < size``, by repeated doubling."""
    table = np.ones(1, dtype=np.uint64)
    step = base
    while len(table) < size:
        more = table * np.uint64(step)
        table = np.concatenate([table, more if modulus == 2**64 else _fold(more)])
        step = step * step % modulus
    return table


def _powers_for(size: int) -> list[np.ndarray]:
    """Powers of both bases and of their inverses."""
    if not _powers or len(_powers[0]) < size:
        _powers[:] = [_power_table(pow(base, sign, modulus), size, modulus)
                      for base, modulus in ((_BASE, 2**64), (_PRIME_BASE, _PRIME)) for sign in (1, -1)]
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


class Texts:
    """A slice of texts: their bytes, and where each text starts and ends."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data = data
        self.bounds = bounds
        self.count = len(bounds) - 1
        up, self._down, prime_up, self._prime_down = _powers_for(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[data] * up[:len(data)], out=self._sums[1:])
        self._prime_sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_fold(_PRIME_VALUES[data] * prime_up[:len(data)]), out=self._prime_sums[1:])
        word = ~_IS_SPACE[data]
        self.is_word = word
        before, after = np.empty_like(word), np.empty_like(word)
        before[1:], after[:-1] = word[:-1], word[1:]
        inner = bounds[(bounds > 0) & (bounds < len(data))]
        if len(data):
            before[0] = after[-1] = False
            before[inner] = False
            after[inner - 1] = False
        self.starts = np.flatnonzero(word & ~before)
        self.ends = np.flatnonzero(word & ~after) + 1
        self.text_of_word = np.searchsorted(bounds, self.starts, side="right") - 1
        self.n_words = np.bincount(self.text_of_word, minlength=self.count)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of each byte range."""
        second = (self._prime_sums[ends] - self._prime_sums[starts]) % np.uint64(_PRIME)
        second = _fold(second * self._prime_down[starts]) % np.uint64(_PRIME)
        return mix(mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + second)
                   + (ends - starts).astype(np.uint64))

    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.starts, self.ends)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words within one text."""
        words = self.word_hashes()
        n = max(0, len(words) - size + 1)
        total = np.zeros(n, dtype=np.uint64)
        for i in range(size):
            total = total * _MIX + words[i:i + n]
        first = np.flatnonzero(self.text_of_word[:n] == self.text_of_word[size - 1:])
        return first, mix(total[first])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, start and end of every line, split at line feeds."""
        breaks = np.flatnonzero(self.data == 0x0A)
        starts = np.sort(np.concatenate([self.bounds[:-1], breaks + 1]), kind="stable")
        text_of_break = np.searchsorted(self.bounds, breaks, side="right") - 1
        per_text = np.bincount(text_of_break, minlength=self.count) + 1
        text = np.repeat(np.arange(self.count), per_text)
        # An empty text shares its start with the next text; both keep one line.
        ends = np.empty(len(text), dtype=np.int64)
        last = np.cumsum(per_text) - 1
        inner = np.ones(len(text), dtype=bool)
        inner[last] = False
        ends[inner] = breaks
        ends[last] = self.bounds[1:]
        return text, starts, ends

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the bytes marked in ``flags`` each text has."""
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]


def text_slices(column: pa.Array | pa.ChunkedArray) -> Iterator[Texts]:
    """The texts of an Arrow column in order, a slice at a time; null counts as empty."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    for chunk in chunks:
        chunk = chunk.cast(pa.large_string())
        if chunk.null_count:
            chunk = chunk.fill_null("")
        if not len(chunk):
            continue
        _, offsets, data = chunk.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
        at = 0
        while at < len(chunk):
            to = int(np.searchsorted(bounds, bounds[at] + SLICE_BYTES, side="right")) - 1
            to = min(max(to, at + 1), len(chunk))
            yield Texts(data[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at])
            at = to
