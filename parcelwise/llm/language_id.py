"""Language identification with segmentation-marginalised unigram models.

The vocabulary of a public tokenizer gives the pieces that words are made of.
Each language has a chance for every piece, and the chance of a word is the
sum over all ways to cut it into pieces.  A forward pass over the characters
computes that sum; a forward and a backward pass give the expected piece
counts from which the chances are learned (expectation maximisation).  No
piece spans two words, so a text's score is the sum of its words' scores, and
each distinct word is scored once per batch of work.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelwise.session import saved

UNKNOWN = "und"
# Labelled documents that each language learns from, at most (about).
DOCS_PER_LANGUAGE = 400
ROUNDS = 3
# Chance of a character that no piece covers, and the weight of unseen pieces.
UNKNOWN_CHANCE = 1e-7
SMOOTHING = 0.01
# Distinct words whose scores a task remembers.
REMEMBERED = 200_000
# Words up to this length are scored many at a time: short enough that even one
# of unknown characters has a chance above zero.  Longer ones are scored one by one.
LONGEST = 32
# After so many characters of a long word, its chance so far is brought back to 1.
RESCALED = 8
# Words scored together, and texts handled at a time.
TOGETHER = 4096
ROWS = 256
_BASE = 0x9E3779B97F4A7C15


def piece_numbers(model_path: str) -> dict[str, int]:
    """The normal pieces of a SentencePiece vocabulary, each with its number."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    return {model.id_to_piece(i): i for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}


def cuts(word: str, pieces: dict[str, int], longest: int) -> list[list[tuple[int, int]]]:
    """For every position of ``word``, the pieces that end there as (start, number)."""
    size = len(word)
    found: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]
    for start in range(size):
        for end in range(start + 1, min(size, start + longest) + 1):
            number = pieces.get(word[start:end])
            if number is not None:
                found[end].append((start, number))
    return found


def forward(found: list[list[tuple[int, int]]], chance: dict[int, float]) -> list[float]:
    """Logarithm of the total chance of all segmentations up to every position."""
    total = [0.0]
    for ends in found[1:]:
        last, here = total[-1], 0.0
        for start, number in ends:
            here += math.exp(total[start] - last) * chance[number]
        total.append(last + math.log(here or UNKNOWN_CHANCE))
    return total


def learn(words: dict[str, int], pieces: dict[str, int], rounds: int = ROUNDS) -> dict[int, float]:
    """Piece chances of one language from its word counts."""
    longest = max(map(len, pieces), default=1)
    graphs = [(cuts("▁" + word, pieces, longest), n) for word, n in words.items()]
    counts: dict[int, float] = {}
    for found, n in graphs:
        for ends in found:
            for _, number in ends:
                counts[number] = counts.get(number, 0.0) + n
    for _ in range(rounds):
        whole = sum(counts.values()) + SMOOTHING * len(pieces)
        chance = {number: (count + SMOOTHING) / whole for number, count in counts.items()}
        counts = dict.fromkeys(counts, 0.0)
        for found, n in graphs:
            ahead = forward(found, chance)
            size = len(found) - 1
            # The chance that a segmentation has a cut at each position.
            cut = [0.0] * size + [1.0]
            for end in range(size, 0, -1):
                if not found[end]:
                    cut[end - 1] += cut[end]
                    continue
                for start, number in found[end]:
                    share = cut[end] * math.exp(ahead[start] - ahead[end]) * chance[number]
                    cut[start] += share
                    counts[number] += n * share
    whole = sum(counts.values()) + SMOOTHING * len(pieces)
    return {number: (count + SMOOTHING) / whole for number, count in counts.items()}


def train(labelled: DataFrame, pieces: dict[str, int], text: str = "text", language: str = "lang",
          key: str = "doc_id", docs_per_language: int = DOCS_PER_LANGUAGE) -> dict[str, dict[int, float]]:
    """Piece chances per language, learned from rows with a text and a language.

    Each language learns from at most about ``docs_per_language`` rows, chosen
    by a hash of the key.  The result has one number per language and
    vocabulary piece seen.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    # Read back from a table, so that Spark knows how few rows it has and sends it to the texts.
    shares = saved(rows.groupBy(language).agg((F.lit(docs_per_language) / F.count(F.lit(1))).alias("_share")), "language-shares")
    chosen = rows.select(language, text, (F.pmod(F.xxhash64(F.lit(5), key), F.lit(1 << 20)) / (1 << 20)
                                          ).alias("_at")).join(shares, language).where("_at < _share")
    words = (chosen.select(F.col(language).alias("language"),
                           F.explode(F.split(text, r"\s+")).alias("word"))
             .where("word != ''").groupBy("language", "word").count())

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        chance = learn(dict(zip(group["word"], group["count"])), pieces)
        return pd.DataFrame({"language": group["language"].iloc[0], "piece": list(chance),
                             "chance": list(chance.values())})

    fitted = words.groupBy("language").applyInPandas(fit, "language string, piece int, chance double")
    models: dict[str, dict[int, float]] = {}
    for row in fitted.toLocalIterator():
        models.setdefault(row["language"], {})[row["piece"]] = row["chance"]
    return dict(sorted(models.items()))


def _codes(words: list[str], sizes: np.ndarray) -> np.ndarray:
    """Characters of each word as a row, filled up with zeros."""
    codes = np.zeros((len(words), int(sizes.max())), np.uint64)
    codes[np.arange(codes.shape[1]) < sizes[:, None]] = np.frombuffer(
        "".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes


class WordScores:
    """Log-likelihoods of words per language, kept for the words met so far."""

    def __init__(self, models: dict[str, dict[int, float]], pieces: dict[str, int]):
        seen = set().union(*models.values()) if models else set()
        known = [piece for piece, number in pieces.items() if number in seen]
        self.longest = max(map(len, known), default=0)
        rare = SMOOTHING / (1000 + SMOOTHING * len(pieces)) / 100
        chances = np.array([[m.get(pieces[piece], rare) for m in models.values()] for piece in known])
        self.powers = np.array([pow(_BASE, i, 2 ** 64) for i in range(LONGEST + 1)], np.uint64)
        hashes = np.array([self._hashes(np.array([[ord(c) for c in piece]], np.uint64))[-1][0]
                           for piece in known], np.uint64)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        # The last row stands for strings that are no piece.
        self.chances = np.concatenate([chances.reshape(len(known), len(models))[order], np.zeros((1, len(models)))])
        self.rows: dict[str, int] = {}
        self.table = np.zeros((0, len(models)))

    def _hashes(self, codes: np.ndarray) -> list[np.ndarray]:
        """Hash of every prefix of each row."""
        found = [np.zeros(len(codes), np.uint64)]
        for i in range(codes.shape[1]):
            found.append(found[-1] * self.powers[1] + codes[:, i] + np.uint64(1))
        return found

    def of_words(self, words: list[str]) -> np.ndarray:
        """Log of the total chance of all segmentations, for many words of up to ``LONGEST`` characters at once."""
        sizes = np.array(list(map(len, words)))
        prefix = self._hashes(_codes(words, sizes))
        total = np.zeros((len(prefix), len(words), self.table.shape[1]))
        total[0] = 1
        for end in range(1, len(prefix)):
            for start in range(max(0, end - self.longest), end):
                piece = prefix[end] - prefix[start] * self.powers[end - start]
                at = np.minimum(np.searchsorted(self.hashes, piece), len(self.hashes) - 1)
                hit = np.flatnonzero(self.hashes[at] == piece)
                total[end, hit] += total[start, hit] * self.chances[at[hit]]
            missed = ~total[end].any(axis=1)
            total[end, missed] = total[end - 1, missed] * UNKNOWN_CHANCE
        return np.log(total[sizes, np.arange(len(words))])

    def of_long(self, word: str) -> np.ndarray:
        """The same for one word of any length."""
        codes = np.frombuffer(word.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        found = [np.zeros((0, 3), np.int64)]
        strings = np.zeros(len(codes) + 1, np.uint64)
        for size in range(1, min(self.longest, len(codes)) + 1):
            strings = strings[:-1] * self.powers[1] + codes[size - 1:]
            at = np.minimum(np.searchsorted(self.hashes, strings), len(self.hashes) - 1)
            start = np.flatnonzero(self.hashes[at] == strings)
            found.append(np.column_stack([start + size, start, at[start]]))
        ends, starts, rows = np.concatenate(found).T
        order = np.argsort(ends, kind="stable")
        bounds = np.searchsorted(ends[order], np.arange(len(codes) + 2)).tolist()
        starts, chances = starts[order], self.chances[rows[order]]
        total, logs = np.ones((len(codes) + 1, self.table.shape[1])), 0.0
        for end in range(1, len(total)):
            a, b = bounds[end], bounds[end + 1]
            total[end] = (total[starts[a:b]] * chances[a:b]).sum(axis=0) if a < b else total[end - 1] * UNKNOWN_CHANCE
            if end % RESCALED == 0:
                scale = total[end].copy()
                total[max(0, end - self.longest):end + 1] /= scale
                logs = logs + np.log(scale)
        return np.log(total[-1]) + logs

    def learn(self, words: set[str]) -> None:
        """Scores the words not met before."""
        if len(self.rows) > REMEMBERED:
            self.rows, self.table = {}, self.table[:0]
        new = [word for word in words if word not in self.rows]
        new.sort(key=len)
        short = sum(len(word) < LONGEST for word in new)
        scores = np.zeros((len(new), self.table.shape[1]))
        for at in range(0, short, TOGETHER):
            upto = min(at + TOGETHER, short)
            scores[at:upto] = self.of_words(["▁" + word for word in new[at:upto]])
        for i in range(short, len(new)):
            scores[i] = self.of_long("▁" + new[i])
        self.rows.update(zip(new, range(len(self.table), len(self.table) + len(new))))
        self.table = np.concatenate([self.table, scores])

    def of_texts(self, texts: list[str]) -> list[np.ndarray]:
        """Log-likelihood of every text in each language."""
        words = [text.split() for text in texts]
        self.learn(set().union(*words))
        return [self.table[[self.rows[word] for word in text]].sum(axis=0) for text in words]


def identify(docs: DataFrame, models: dict[str, dict[int, float]], pieces: dict[str, int],
             text: str = "text") -> DataFrame:
    """``docs`` with its text replaced by ``lang_pred`` and ``score``.

    The prediction is the language under which the whole text is most likely;
    ``score`` is its probability against the other languages, all equally
    likely beforehand.  A text that is null or has no letter, or any text when
    no language was learned, gets ``und`` and score 0.  Ties go to the first
    language in code-point order.
    """
    kept = [c for c in docs.columns if c != text]
    languages = list(models)
    shared = docs.sparkSession.sparkContext.broadcast((models, pieces))

    def judge(total: np.ndarray) -> tuple[str, float]:
        best = int(total.argmax())
        return languages[best], float(1 / np.exp(total - total[best]).sum())

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = WordScores(*shared.value)
        for part in parts:
            for at in range(0, len(part), ROWS):
                few = part.slice(at, ROWS)
                texts = few.column(few.schema.get_field_index(text)).to_pylist()
                judged = [(UNKNOWN, 0.0)] * len(texts)
                worded = [i for i, t in enumerate(texts) if languages and t is not None and any(map(str.isalpha, t))]
                for i, total in zip(worded, scores.of_texts([texts[i] for i in worded])):
                    judged[i] = judge(total)
                yield pa.RecordBatch.from_arrays(
                    [few.column(few.schema.get_field_index(c)) for c in kept]
                    + [pa.array([j[0] for j in judged], pa.string()), pa.array([j[1] for j in judged], pa.float64())],
                    names=[*kept, "lang_pred", "score"])

    schema = T.StructType([docs.schema[c] for c in kept]
                          + [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return docs.select(*kept, text).mapInArrow(batches, schema)


def held_out(key: Column) -> Column:
    """Whether a row is kept from training: a fifth of all keys, by checksum."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(5)) == 0
