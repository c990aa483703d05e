"""Byte-level BPE encoding and decoding in padded numpy matrices.

A text is cut by the split pattern into words, and each word is merged on its
own, from single bytes: of all neighbouring tokens that join into a token of
the vocabulary, those that give the lowest rank join first, from left to right.

The words of a batch that a worker has not met yet are merged together.  Words
of similar length form a matrix with one word a row, padded at the end.  Each
round looks for the leftmost pair of minimum rank in every row, merges it
together with later equal pairs of the row, and moves the rest of the row up.
What two tokens join into is looked up in a hash table, for all rows at once.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Words whose tokens a worker remembers; longer words are merged anew each time.
REMEMBERED = 400_000
REMEMBERED_LENGTH = 48
# Characters of text that are cut into words before their tokens are looked up.
TOGETHER = 1 << 20
# Cells of one matrix.
CELLS = 1 << 20
# Rows of a batch that are handled at a time.
ROWS = 256

_NONE = np.int32(2**31 - 1)
_HASH = np.uint64(0x9E3779B97F4A7C15)


class PairTable:
    """Which token two neighbouring tokens join into, or ``none``: a hash table with linear probing."""

    def __init__(self, left: np.ndarray, right: np.ndarray, joined: np.ndarray, none: int = _NONE):
        self._none = none
        keys = self._key(left, right)
        self._bits = max(4, int(4 * len(keys)).bit_length())
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._joined = np.full(1 << self._bits, none, np.int32)
        slot = self._slot(keys)
        while len(keys):
            first = np.zeros(len(keys), bool)
            first[np.unique(slot, return_index=True)[1]] = True
            placed = first & (self._keys[slot] == -1)
            self._keys[slot[placed]] = keys[placed]
            self._joined[slot[placed]] = joined[placed]
            keys, joined = keys[~placed], joined[~placed]
            slot = (slot[~placed] + 1) & (len(self._keys) - 1)

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right.astype(np.int64)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * _HASH) >> np.uint64(64 - self._bits)).astype(np.int64)

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token of each pair, or ``none`` where the two do not join."""
        keys = self._key(left, right)
        slot = self._slot(keys)
        found = np.full(len(keys), self._none, np.int32)
        open_keys = np.arange(len(keys))
        while len(open_keys):
            there = self._keys[slot]
            hit = there == keys[open_keys]
            found[open_keys[hit]] = self._joined[slot[hit]]
            further = ~hit & (there != -1)
            open_keys, slot = open_keys[further], (slot[further] + 1) & (len(self._keys) - 1)
        return found


class Vocabulary:
    """Tokens by rank.  The rank of a token is also its number.

    Every longer token has to come out of its own bytes by merges.  This holds
    for every trained vocabulary, and makes it safe to merge all equal pairs of
    a row in one round: no pair that such a merge creates can have a lower rank.
    """

    def __init__(self, tokens: dict[bytes, int]):
        self.tokens = [b""] * (max(tokens.values()) + 1)
        for token, rank in tokens.items():
            self.tokens[rank] = token
        self._single = np.array([tokens[bytes([i])] for i in range(256)], np.int32)
        pairs = np.array([(tokens[token[:cut]], tokens[token[cut:]], rank)
                          for token, rank in tokens.items() for cut in range(1, len(token))
                          if token[:cut] in tokens and token[cut:] in tokens], np.int32).reshape(-1, 3)
        self._pairs = PairTable(*pairs.T)
        # Bytes that stand side by side in no token never end up in one.
        self._together = np.zeros((256, 256), bool)
        for token in tokens:
            self._together[list(token[:-1]), list(token[1:])] = True

    @classmethod
    def read(cls, lines: Sequence[bytes]) -> Vocabulary:
        """From lines that hold a token in base64 and its rank."""
        return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))})

    def check(self) -> None:
        """Raises ``ValueError`` if merges do not give every token from its bytes."""
        tokens = [token for token in self.tokens if token]
        wrong = [token for token, ids in zip(tokens, self.merge(tokens)) if len(ids) != 4]
        if wrong:
            raise ValueError(f"{len(wrong)} tokens do not come out of merges, such as {wrong[0]!r}")

    def merge(self, words: Sequence[bytes]) -> list[bytes]:
        """The token numbers of each word, which is not empty, as little-endian 32-bit integers."""
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        apart = np.ones(len(data), bool)
        apart[:-1] = ~self._together[data[:-1], data[1:]]
        apart[ends - 1] = True
        to = np.flatnonzero(apart) + 1
        sizes = np.diff(to, prepend=0)
        tokens = np.full(len(data), -1, np.int32)
        order = np.argsort(sizes, kind="stable")
        at = 0
        while at < len(order):
            # Rows of up to twice the shortest length, as many as the matrix may hold.
            widest = max(8, 2 * int(sizes[order[at]]))
            until = int(np.searchsorted(sizes[order], widest, side="right"))
            some = order[at:min(until, at + max(1, CELLS // widest))]
            self._merge_rows(data, to[some] - sizes[some], sizes[some], tokens)
            at += len(some)
        used = tokens >= 0
        ends = (4 * np.cumsum(used)[ends - 1]).tolist()
        numbers = tokens[used].astype("<i4").tobytes()
        return [numbers[a:b] for a, b in zip([0, *ends], ends)]

    def _merge_rows(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, tokens: np.ndarray) -> None:
        """Merges byte ranges of ``data``, one a row; writes their tokens at each range's start."""
        filled = np.arange(sizes.max()) < sizes[:, None]
        row = np.full(filled.shape, -1, np.int32)
        row[filled] = self._single[data[(starts[:, None] + np.arange(filled.shape[1]))[filled]]]
        rank = np.full(row.shape, _NONE, np.int32)
        fresh = filled
        while True:
            # Pairs with a token that is new in this round are looked up.
            stale = fresh[:, :-1] | fresh[:, 1:]
            stale &= row[:, 1:] >= 0
            rank[:, -1] = _NONE
            rank[:, :-1][row[:, 1:] < 0] = _NONE
            rank[:, :-1][stale] = self._pairs.join(row[:, :-1][stale], row[:, 1:][stale])
            best = rank.min(axis=1)
            done = best == _NONE
            if done.any():
                ready = row[done]
                used = ready >= 0
                tokens[(starts[done][:, None] + np.arange(row.shape[1]))[used]] = ready[used]
                row, rank, best, starts = row[~done], rank[~done], best[~done], starts[~done]
                if not len(row):
                    return
            hit = rank == best[:, None]
            if (hit[:, 1:] & hit[:, :-1]).any():
                # Of pairs that overlap, every second one merges, from the left.
                place = np.arange(hit.shape[1])
                hit &= (place - np.maximum.accumulate(np.where(hit, -1, place), axis=1)) % 2 == 1
            row = np.where(hit, best[:, None], row)
            kept = row >= 0
            kept[:, 1:] &= ~hit[:, :-1]
            left = kept.sum(axis=1)
            filled = np.arange(left.max()) < left[:, None]
            moved = [np.full(filled.shape, empty, row.dtype) for empty in (-1, _NONE)]
            fresh = np.zeros(filled.shape, bool)
            moved[0][filled], moved[1][filled], fresh[filled] = row[kept], rank[kept], hit[kept]
            row, rank = moved


class Encoder:
    """Encodes texts and remembers the tokens of the words it has met."""

    def __init__(self, vocabulary: Vocabulary, split: str = SPLIT):
        self.vocabulary = vocabulary
        self._split = regex.compile(split)
        self._known: dict[str, bytes] = {}

    def _words(self, text: str) -> Iterator[list[str]]:
        """The words of a text, in parts, so that a long text is never held as words in whole."""
        if len(text) <= TOGETHER:
            yield self._split.findall(text)
            return
        found = self._split.finditer(text)
        while words := [match[0] for match in islice(found, TOGETHER // 8)]:
            yield words

    def _tokens(self, parts: list[list[str]]) -> list[bytes]:
        """The token numbers of each list of words."""
        if len(self._known) > REMEMBERED:
            self._known.clear()
        known = self._known
        new = list(set(chain.from_iterable(parts)).difference(known))
        long = {}
        for word, ids in zip(new, self.vocabulary.merge([word.encode() for word in new]) if new else ()):
            (known if len(word) <= REMEMBERED_LENGTH else long)[word] = ids
        if long:
            known = known | long
        return [b"".join(map(known.__getitem__, words)) for words in parts]

    def encode(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        """The token numbers of each text, as little-endian 32-bit integers; null counts as empty."""
        waiting: list[list[str]] = []
        size = 0
        for text in texts:
            text = text or ""
            if size and size + len(text) > TOGETHER:
                yield from self._tokens(waiting)
                waiting, size = [], 0
            if len(text) > TOGETHER:
                yield b"".join(self._tokens([words])[0] for words in self._words(text))
            else:
                waiting += self._words(text)
                size += len(text) + 1
        yield from self._tokens(waiting)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that token numbers stand for."""
        return b"".join(map(self.vocabulary.tokens.__getitem__, np.frombuffer(ids, "<i4").tolist()))


@lru_cache(maxsize=2)
def _shared_encoder(lines: tuple[bytes, ...], split: str) -> Encoder:
    """One encoder for all tasks that a worker runs, so that it keeps what it remembers."""
    return Encoder(Vocabulary.read(lines), split)


def _slices(parts: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """A few rows at a time, so that neither the texts of a large batch nor its results are held at once."""
    for part in parts:
        yield from (part.slice(at, ROWS) for at in range(0, len(part), ROWS))


def tokenizer(spark: SparkSession, path: str, split: str = SPLIT):
    """Functions of a column that encode texts by the rank file at ``path``, and decode them.

    The first turns a string column into token numbers, packed as
    little-endian unsigned 32-bit integers; the second turns those back into
    the bytes of the text.  Nothing is added or dropped: strings that look like
    special tokens are ordinary text.  A null or empty text gives no tokens,
    and no tokens give no bytes.  What counts as a letter follows the Unicode
    version of the ``regex`` package.  The file is read by the driver and
    travels with the tasks.
    """
    with open(path, "rb") as file:
        rank_lines = tuple(file.read().splitlines())
    Vocabulary.read(rank_lines).check()
    lines = spark.sparkContext.broadcast(rank_lines)

    @F.arrow_udf("binary")
    def encode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _shared_encoder(lines.value, split)
        for part in _slices(parts):
            yield pa.array(encoder.encode(part.to_pylist()), pa.binary())

    @F.arrow_udf("binary")
    def decode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _shared_encoder(lines.value, split)
        for part in _slices(parts):
            yield pa.array((encoder.decode(ids.as_py() or b"") for ids in part), pa.binary())

    return encode, decode
