"""SentencePiece encoding with seeded merge-dropout, and lossless decoding.

A merge-type (BPE) model encodes a text by an agenda of candidate merges, best
first.  With dropout, a candidate that comes up is skipped with a given
chance, so the same word is cut in different ways and a model sees more
segmentations.  The choice is made by a hash of the document, the place of the
word in it and the candidate instead of a random generator, so a rerun gives the
same pieces.  Every segmentation decodes to the exact text.

Pieces never span a word end, so a text is encoded unit by unit, where a unit
is a word with the spaces before it.  The pieces of a unit depend only on which
of its candidates are skipped.  An encoder remembers units without skipped
candidates; the agendas of new units, and of all sets of skipped candidates in a
batch, are worked off together with numpy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelwise.llm.byte_bpe import PairTable
from parcelwise.llm.words import mix

SPACE = "▁"
DROPOUT = 0.1
# Units whose pieces an encoder remembers.
REMEMBERED = 250_000
# Units up to this length are encoded together and remembered, longer ones are encoded on their own.
SHORT = 32
# Units that are encoded together.
TOGETHER = 1 << 14
# Rows handed back to Spark at a time.
ROWS = 256

_UNIT = re.compile(r" *[^ \n]+|\n| +")
_MASK = (1 << 64) - 1
# More candidates than come up in any unit.
_ALL = 1 << 62


def _drawn(key, nth):
    """A number below 2^32 for the candidate that comes up as ``nth``; takes whole numbers or uint64 arrays."""
    drawn = (key + (nth * 0x9E3779B97F4A7C15 & _MASK)) & _MASK
    drawn = (drawn ^ (drawn >> 32)) * 0xD6E8FEB86659FD93 & _MASK
    drawn = (drawn ^ (drawn >> 29)) * 0xD6E8FEB86659FD93 & _MASK
    return drawn >> 32


class MergeModel:
    """Pieces of a merge-type SentencePiece model with byte fallback."""

    def __init__(self, model_path: str):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.ranks: dict[str, tuple[float, int]] = {}
        self.bytes_of: list[bytes] = []
        self.byte_ids = [0] * 256
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes_of.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.bytes_of.append(b"")
            else:
                self.ranks[piece] = (-model.get_score(i), i)
                self.bytes_of.append(piece.replace(SPACE, " ").encode())

    @cached_property
    def inner_spaces(self) -> bool:
        """Whether some piece goes on after a word's end, which would break units."""
        return any("\n" in p and len(p) > 1 or SPACE in p.lstrip(SPACE) for p in self.ranks)

    def encode_unit(self, unit: str, dropout: float = 0.0, key: int = 0) -> list[int]:
        """Piece numbers of one unit; ``key`` decides which candidates are skipped."""
        return self._cut_unit(unit, dropout, key, _ALL)[0]

    def _cut_unit(self, unit: str, dropout: float, key: int, until: int) -> tuple[list[int], int]:
        """Piece numbers of one unit, and how many candidates came up.

        Candidates come up by score, then from left to right.  A skipped
        candidate returns only when one of its sides has changed.  None is
        skipped after the first ``until``.
        """
        ranks = self.ranks
        # A literal space mark would decode to a space; it goes to bytes below.
        parts = [SPACE if c == " " else "\0" + c if c == SPACE else c for c in unit]
        size = len(parts)
        after = list(range(1, size + 1))
        before = list(range(-1, size - 1))
        agenda = []
        for left in range(size - 1):
            found = ranks.get(parts[left] + parts[left + 1])
            if found:
                agenda.append((found[0], left, left + 1, found[1]))
        heapify(agenda)
        limit = int(dropout * (1 << 32))
        lengths = [1] * size
        came_up = 0
        while agenda:
            _, left, right, piece = heappop(agenda)
            if not lengths[left] or after[left] != right:
                continue
            merged = parts[left] + parts[right] if right < size else ""
            if ranks.get(merged, (0, -1))[1] != piece:
                continue
            came_up += 1
            if came_up <= until and limit and _drawn(key, came_up - 1) < limit:
                continue
            parts[left] = merged
            lengths[left] += lengths[right]
            lengths[right] = 0
            following = after[left] = after[right]
            if following < size:
                before[following] = left
                found = ranks.get(merged + parts[following])
                if found:
                    heappush(agenda, (found[0], left, following, found[1]))
            previous = before[left]
            if previous >= 0:
                found = ranks.get(parts[previous] + merged)
                if found:
                    heappush(agenda, (found[0], previous, left, found[1]))
        out: list[int] = []
        for part, length in zip(parts, lengths):
            if length:
                found = ranks.get(part)
                if found:
                    out.append(found[1])
                else:
                    out.extend(self.byte_ids[b] for b in part.lstrip("\0" if len(part) > 1 else "").encode())
        return out, came_up

    @cached_property
    def _tables(self) -> tuple[np.ndarray, PairTable, np.ndarray]:
        """Piece of every character, what pairs of pieces merge into, and the score of every piece.

        The last score, which stands for no piece, is infinite.
        """
        number = {piece: i for piece, (_, i) in self.ranks.items()}
        single = np.full(0x110000, -1, np.int32)
        for piece, i in number.items():
            if len(piece) == 1 and piece != SPACE:
                single[ord(piece)] = i
        single[ord(" ")] = number.get(SPACE, -1)
        pairs = np.array([(number[piece[:cut]], number[piece[cut:]], i)
                          for piece, i in number.items() for cut in range(1, len(piece))
                          if piece[:cut] in number and piece[cut:] in number], np.int32).reshape(-1, 3)
        score = np.full(len(self.bytes_of) + 1, np.inf, np.float32)
        for rank, i in self.ranks.values():
            score[i] = rank
        return single, PairTable(*pairs.T, none=len(self.bytes_of)), score

    @cached_property
    def _simple(self) -> bool:
        """Whether every character inside a longer piece is a piece itself."""
        return all(c in self.ranks for piece in self.ranks for c in piece)

    def encode_units(self, units: list[str], dropout: float = 0.0, key: int = 0) -> list[bytes]:
        """Piece numbers of many units, as int32 bytes; the same as :meth:`encode_unit` gives."""
        return self.cut_units(units, dropout, np.full(len(units), key, np.uint64), np.full(len(units), _ALL))[0]

    def cut_units(self, units: list[str], dropout: float, keys: np.ndarray,
                  until: np.ndarray) -> tuple[list[bytes], np.ndarray]:
        """Piece numbers of many units, as int32 bytes, and how many candidates came up in each.

        Every unit has its own key, and skips none after its first ``until`` candidates.
        """
        came_up = np.zeros(len(units), np.int64)
        found: list[bytes | None] = [None] * len(units)
        single = self._tables[0]
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        short = np.argsort(lengths, kind="stable")[:np.count_nonzero(lengths <= SHORT) if self._simple else 0]
        for at in range(0, len(short), TOGETHER):
            rows = short[at:at + TOGETHER]
            sizes = lengths[rows]
            text = "".join(map(units.__getitem__, rows.tolist()))
            symbols = single[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
            known = np.minimum.reduceat(symbols, np.cumsum(sizes) - sizes) >= 0
            rows = rows[known]
            numbers, came_up[rows] = self._merged(sizes[known], symbols[np.repeat(known, sizes)], dropout,
                                                  keys[rows], until[rows])
            for i, pieces in zip(rows.tolist(), numbers):
                found[i] = pieces
        for i, unit in enumerate(units):
            if found[i] is None:
                pieces, came_up[i] = self._cut_unit(unit, dropout, int(keys[i]), int(until[i]))
                found[i] = np.array(pieces, np.int32).tobytes()
        return found, came_up

    def _merged(self, sizes: np.ndarray, symbols: np.ndarray, dropout: float, keys: np.ndarray,
                until: np.ndarray) -> tuple[list[bytes], np.ndarray]:
        """Works off the agendas of all units at once, one candidate of each unit at a time."""
        _, pairs, score = self._tables
        # Every unit has a row of cells, and one more for its end.  All arrays are flat.
        width = int(sizes.max(initial=0)) + 1
        none = len(score) - 1
        starts = np.arange(len(sizes), dtype=np.int32) * np.int32(width)
        cells = np.arange(len(sizes) * width, dtype=np.int32)
        part = np.full(len(cells), -1, np.int32)
        used = (np.arange(width) < sizes[:, None]).ravel()
        part[used] = symbols
        after, before = cells + np.int32(1), cells - np.int32(1)
        after[starts + sizes - 1] = starts + np.int32(width - 1)
        result = np.full(len(cells), none, np.int32)
        inner = np.flatnonzero(used[:-1] & used[1:])
        result[inner] = pairs.join(part[inner], part[inner + 1])
        agenda = score[result]
        limit = int(dropout * (1 << 32))
        came_up = np.zeros(len(sizes), np.int64)
        last = int(until.max(initial=0)) if limit else 0
        rows = np.arange(len(sizes))
        nth = 0
        while len(rows):
            left = starts[rows] + agenda.reshape(-1, width)[rows].argmin(axis=1).astype(np.int32)
            due = agenda[left] < np.inf
            rows, left = rows[due], left[due]
            came_up[rows] = nth + 1
            first = starts[rows]
            if nth < last:
                skip = (until[rows] > nth) & (_drawn(keys[rows], nth) < limit)
                agenda[left[skip]] = np.inf
                left, first = left[~skip], first[~skip]
            nth += 1
            right = after[left]
            part[left] = result[left]
            part[right] = -1
            agenda[right] = np.inf
            following = after[right]
            after[left] = following
            before[following] = left
            previous = before[left]
            # The pairs on both sides of the merged piece are new candidates.
            to_right, to_left = part[following] >= 0, previous >= first
            agenda[left[~to_right]] = np.inf
            place = np.concatenate([left[to_right], previous[to_left]])
            piece = pairs.join(part[place], part[after[place]])
            result[place] = piece
            agenda[place] = score[piece]
        kept = part >= 0
        numbers = part[kept].tobytes()
        ends = (4 * np.cumsum(kept.reshape(-1, width).sum(axis=1))).tolist()
        return [numbers[a:b] for a, b in zip([0, *ends], ends)], came_up

    @cached_property
    def _spelled(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all pieces, and where those of each piece start and how many they are."""
        sizes = np.fromiter(map(len, self.bytes_of), np.int64, len(self.bytes_of))
        return np.frombuffer(b"".join(self.bytes_of), np.uint8), np.cumsum(sizes) - sizes, sizes

    def decode_many(self, texts: list[np.ndarray]) -> list[bytes]:
        """The bytes of several texts from their piece numbers, without the space put before each start."""
        if not texts:
            return []
        spelled, starts, sizes = self._spelled
        ids = np.concatenate(texts)
        ends = np.cumsum(sizes[ids])
        place = np.repeat(starts[ids] - ends + sizes[ids], sizes[ids]) + np.arange(ends[-1] if len(ends) else 0)
        joined = spelled[place].tobytes()
        ends = np.concatenate([[0], ends])[np.cumsum([0, *map(len, texts)])].tolist()
        return [joined[a + 1:b] for a, b in zip(ends, ends[1:])]

    def decode(self, ids) -> str:
        """The text of piece numbers, without the space put before its start."""
        return b"".join(map(self.bytes_of.__getitem__, ids))[1:].decode()


class _Nodes(dict):
    """Numbers of units.  A short one that is new gets the next number, a long one always 0."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, unit: str) -> int:
        if len(unit) > SHORT:
            return 0
        self.new.append(unit)
        self[unit] = number = len(self) + 1
        return number


class Encoder:
    """Encodes texts with merge-dropout; the same seed, text and number give the same pieces."""

    def __init__(self, model: MergeModel, dropout: float = DROPOUT, seed: int = 0):
        if model.inner_spaces:
            raise ValueError("a piece of this model spans the end of a word")
        self.model, self.dropout, self.seed = model, dropout, seed
        self._forget()

    def _forget(self) -> None:
        # A node is a unit with a set of skipped candidates.  Node 0 stands for units too long to remember.
        self.nodes = _Nodes()
        # Node reached from another (times 256) by skipping one more candidate, later than the others.
        self.further: dict[int, int] = {}
        # Piece numbers of every node, as int32 bytes, and how many candidates come up.
        self.pieces: list[bytes] = [b""]
        self.came_up = np.zeros(1, np.int64)

    def _learn(self, units: list[str], keys: np.ndarray, until: np.ndarray) -> range:
        """New nodes for units that skip what their keys say among the first ``until`` candidates."""
        pieces, came_up = self.model.cut_units(units, self.dropout, keys, until)
        self.pieces += pieces
        self.came_up = np.concatenate([self.came_up, came_up])
        return range(len(self.pieces) - len(pieces), len(self.pieces))

    def _skip(self, every: list[str], node: np.ndarray, keys: np.ndarray) -> None:
        """Moves ``node`` of every unit on to the set of candidates that it skips."""
        limit = int(self.dropout * (1 << 32))
        at, nth = np.arange(len(every)), np.zeros(len(every), np.int64)
        while len(at):
            skipping = []
            while len(at):  # until each unit skips its next candidate or has none left
                more = nth < self.came_up[node[at]]
                at, nth = at[more], nth[more]
                skip = _drawn(keys[at], nth.astype(np.uint64)) < limit
                skipping.append((at[skip], nth[skip]))
                at, nth = at[~skip], nth[~skip] + 1
            at, nth = map(np.concatenate, zip(*skipping))
            steps = (node[at] * 256 + nth).tolist()
            new = {step: i for i, step in enumerate(steps) if step not in self.further}
            if new:
                first = np.fromiter(new.values(), np.int64, len(new))
                self.further.update(zip(new, self._learn([every[i] for i in at[first]], keys[at[first]], nth[first] + 1)))
            node[at] = np.fromiter(map(self.further.__getitem__, steps), np.int64, len(steps))
            nth += 1

    def encode(self, texts: list[str], numbers: list[int]) -> list[np.ndarray]:
        """Piece numbers of every text; ``numbers`` tell apart texts that should vary."""
        if len(self.nodes) > REMEMBERED:
            self._forget()
        cut = [_UNIT.findall(" " + text) for text in texts]
        every = list(chain.from_iterable(cut))
        sizes = np.array([len(units) for units in cut], np.int64)
        ends = np.cumsum(sizes)
        starts = mix(np.array([(number + self.seed * 0xA0761D6478BD642F) & _MASK for number in numbers], np.uint64))
        keys = mix(np.repeat(starts, sizes) + (np.arange(len(every)) - np.repeat(ends - sizes, sizes)).astype(np.uint64))
        node = np.fromiter(map(self.nodes.__getitem__, every), np.int64, len(every))
        if self.nodes.new:
            none = np.zeros(len(self.nodes.new), np.int64)
            self._learn(self.nodes.new, none.astype(np.uint64), none)
            self.nodes.new = []
        if self.dropout:
            self._skip(every, node, keys)
        pieces = list(map(self.pieces.__getitem__, node.tolist()))
        for i in np.flatnonzero(node == 0).tolist():
            pieces[i] = np.array(self.model.encode_unit(every[i], self.dropout, int(keys[i])), np.int32).tobytes()
        # Sets of skipped candidates seldom come again outside of a batch.
        self.further.clear()
        del self.pieces[1 + len(self.nodes):]
        self.came_up = self.came_up[:len(self.pieces)]
        return [np.frombuffer(b"".join(pieces[end - size:end]), np.int32)
                for size, end in zip(sizes.tolist(), ends.tolist())]


@lru_cache(maxsize=2)
def shared_model(model_path: str) -> MergeModel:
    """One model for all tasks that a worker runs."""
    return MergeModel(model_path)


def encode_documents(docs: DataFrame, model_path: str, key: str | Sequence[str] = "doc_id", text: str = "text",
                     dropout: float = DROPOUT, seed: int = 0) -> DataFrame:
    """``docs`` with its text replaced by piece numbers, and a check that they decode to it.

    Adds ``pieces`` (array of int), ``n_pieces`` and ``lossless``, which is
    true when decoding gives back the exact text.  Rows vary by ``key``, one
    column or several, and by their text.  A null text gives null pieces, 0 and true; an empty
    text gives the single piece for the space put before every text.
    """
    kept = [c for c in docs.columns if c not in (text, "pieces", "n_pieces", "lossless")]
    number = "_number"
    numbered = docs.select(*kept, F.col(text).alias("_text"),
                           F.xxhash64(*([key] if isinstance(key, str) else key), text).alias(number))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # What an encoder remembers goes with the task, so that later jobs have the memory.
        encoder = Encoder(shared_model(model_path), dropout, seed)
        for part in parts:
            texts = part.column(part.schema.get_field_index("_text"))
            numbers = part.column(part.schema.get_field_index(number))
            for at in range(0, len(part), ROWS):
                few = part.slice(at, ROWS)
                values = texts.slice(at, ROWS).to_pylist()
                given = [i for i, value in enumerate(values) if value is not None]
                pieces: list[np.ndarray | None] = [None] * len(values)
                for i, found in zip(given, encoder.encode([values[i] for i in given],
                                                          numbers.slice(at, ROWS).take(pa.array(given, pa.int64())).to_pylist())):
                    pieces[i] = found
                decoded = dict(zip(given, encoder.model.decode_many([pieces[i] for i in given])))
                lossless = [value is None or decoded[i] == value.encode() for i, value in enumerate(values)]
                sizes = np.array([0 if p is None else len(p) for p in pieces], np.int64)
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                joined = np.concatenate([p for p in pieces if p is not None] or [np.empty(0, np.int32)])
                lists = pa.ListArray.from_arrays(
                    pa.array(offsets), pa.array(joined, pa.int32()),
                    mask=pa.array([p is None for p in pieces]))
                yield pa.RecordBatch.from_arrays(
                    [few.column(few.schema.get_field_index(c)) for c in kept]
                    + [lists, pa.array(sizes), pa.array(lossless)],
                    names=[*kept, "pieces", "n_pieces", "lossless"])

    schema = T.StructType([docs.schema[c] for c in kept] + [
        T.StructField("pieces", T.ArrayType(T.IntegerType())), T.StructField("n_pieces", T.LongType()),
        T.StructField("lossless", T.BooleanType())])
    return numbered.mapInArrow(batches, schema)
