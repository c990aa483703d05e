"""Removal of runs of lines that repeat, by a suffix array over line numbers.

Every line that occurs more than once gets a number, and every place in a
document starts a suffix: the sequence of line numbers from there on.  Prefix
doubling sorts all suffixes at once: from their order by ``n`` lines follows
the order by ``2n`` lines, since the second half of a suffix's first ``2n``
lines is itself a suffix.  Suffixes that share a prefix lie next to each other
in that order and form a longest-common-prefix interval.

Only prefixes of at least ``min_words`` words matter.  Each place looks up the
shortest such prefix, and each line the shortest such run that ends with it,
so a repeated run is covered from its first to its last line however long it
is, and the doubling stops at ``min_words`` lines.  The first copy of an
interval's prefix stays, later ones are deleted.  Of a later copy that
overlaps the first one, only the lines after the first copy go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.llm.words import SPACES, Texts, text_slices
from parcelwise.session import saved

# A run of lines counts as a passage from this many words on.
MIN_WORDS = 50

_BLANK = "".join(map(chr, SPACES))


def lines_with_runs(texts: Texts, min_words: int) -> dict[str, np.ndarray | pa.Array]:
    """Lines with a word, and the lengths of the shortest long-enough runs that start there.

    ``at`` counts such lines within a text.  ``level`` is the largest ``k`` for
    which the order by ``2^k`` lines is needed at this line, -1 for none.
    """
    text, starts, ends = texts.lines()
    low, high = np.searchsorted(texts.starts, starts), np.searchsorted(texts.starts, ends)
    worded = high > low
    text, starts, ends, low, high = (x[worded] for x in (text, starts, ends, low, high))
    every = np.arange(len(text))
    # The shortest run from each line on, and the shortest run up to each line.
    to = np.searchsorted(high, low + min_words)
    since = np.searchsorted(low, high - min_words, side="right") - 1
    onward = (to < len(text)) & (text[np.minimum(to, len(text) - 1)] == text)
    back = (since >= 0) & (text[since] == text)
    runs = np.unique(np.concatenate([
        every[onward] * (min_words + 1) + (to - every + 1)[onward],
        since[back] * (min_words + 1) + (every - since + 1)[back]]))
    start, size = np.divmod(runs, min_words + 1)

    # A run of 2^k lines or more is named by its first and its last 2^k lines,
    # and the order by 2^(k+1) lines needs that by 2^k lines at two places.
    level = np.full(len(text), -1)
    needed = np.zeros(len(text), dtype=bool)
    rank = np.frexp(size)[1] - 1
    for k in range(rank.max(initial=-1), -1, -1):
        needed[np.flatnonzero(needed) + 2 ** k] = True
        needed[start[rank == k]] = True
        needed[(start + size - 2 ** k)[rank == k]] = True
        level[needed & (level < 0)] = k
    bounds = np.searchsorted(start, np.arange(len(text) + 1)).astype(np.int32)
    return {"text": text, "at": every - np.searchsorted(text, text), "level": level,
            "line": texts.hashes(starts, ends).view(np.int64), "bytes": ends - starts,
            "runs": pa.ListArray.from_arrays(pa.array(bounds), pa.array(size.astype(np.int32)))}


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per line that lies in a run of enough words; ``docs`` has key, version and text."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            first = 0
            for texts in text_slices(part.column("text")):
                found = lines_with_runs(texts, min_words)
                rows = pa.array(found["text"] + first)
                first += texts.count
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(rows), part.column("version").take(rows),
                     *[pa.array(found[c].astype(np.int32)) for c in ("at", "level")], pa.array(found["line"]),
                     pa.array(found["bytes"].astype(np.int64)), found["runs"]],
                    names=["key", "version", "at", "level", "line", "bytes", "runs"],
                ).filter(pa.array(found["level"] >= 0))

    return docs.select("key", "version", "text").mapInArrow(
        batches, f"key {dict(docs.dtypes)['key']}, version long, at int, level int, line long, bytes long, "
                 "runs array<int>")


def _ranked(suffixes: DataFrame, *by: str) -> DataFrame:
    """``suffixes`` with their ``rank`` in the order of ``by``; those equal to no other are left out.

    Equal suffixes are one row while they are sorted, however many there are.
    """
    order = saved(suffixes.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").orderBy(*by)
                  .select(*[F.col(c).alias(f"_{c}") for c in by],
                          F.monotonically_increasing_id().alias("_place")), "suffix-order")
    same = [F.col(c) == F.col(f"_{c}") for c in by]
    return saved(suffixes.join(order, same).select(
        "key", "version", "at", "level", "runs", F.col("_place").alias("rank")), "suffixes")


def _prefixes(suffixes: DataFrame, length: int) -> DataFrame:
    """Runs of ``length`` to ``2 length - 1`` lines, each named by the ranks of its two ends.

    ``suffixes`` are ranked by ``length`` lines, so two of them cover the run.
    """
    runs = (suffixes.select("key", "version", "at", "rank", F.explode("runs").alias("size"))
            .where(F.col("size").between(length, 2 * length - 1)))
    if length == 1:
        return runs.withColumn("last", F.col("rank"))
    tail = suffixes.select(F.col("key").alias("_key"), F.col("version").alias("_version"),
                           F.col("at").alias("_at"), F.col("rank").alias("last")
                           ).dropDuplicates(["_key", "_version", "_at"])
    return runs.join(tail, F.col("key").eqNullSafe(F.col("_key")) & (F.col("version") == F.col("_version"))
                     & (F.col("at") + F.col("size") - length == F.col("_at"))).select(
        "key", "version", "at", "rank", "size", "last")


def later_copies(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(key, version, at, size)`` of every run of lines with an earlier copy, without lines of the first copy.

    ``docs`` has ``key``, ``version`` and ``text``; documents are in order of
    key and version, and ``at`` counts the lines with a word.
    """
    lines = saved(_lines(docs, min_words), "lines")
    suffixes = _ranked(lines, "line", "bytes")
    prefixes = _prefixes(suffixes, 1)
    length = 1
    while 2 * length <= min_words:
        ahead = (Window.partitionBy("key", "version").orderBy("at").rangeBetween(length, length))
        longer = (suffixes.withColumn("next", F.first("rank").over(ahead))
                  .where(F.col("next").isNotNull() & (F.col("level") >= length.bit_length())))
        suffixes = _ranked(longer, "rank", "next")
        if suffixes.isEmpty():
            break
        length *= 2
        prefixes = prefixes.unionByName(_prefixes(suffixes, length))
    prefixes = saved(prefixes, "prefixes")
    place = F.struct("key", "version", "at")
    intervals = saved(prefixes.groupBy("size", "rank", "last").agg(
        F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "intervals")
    # Lines by which the first copy reaches into a later one.
    first_end = F.col("first.at") + F.col("size")
    overlap = F.when(F.col("key").eqNullSafe(F.col("first.key")) & (F.col("version") == F.col("first.version")),
                     F.greatest(first_end - F.col("at"), F.lit(0))).otherwise(0)
    return (prefixes.join(intervals, ["size", "rank", "last"]).where(~place.eqNullSafe(F.col("first")))
            .select("key", "version", (F.col("at") + overlap).alias("at"), (F.col("size") - overlap).alias("size")))


def cut_lines(text: str, runs: list[tuple[int, int]]) -> tuple[str, int]:
    """``text`` without the lines of ``runs`` (start and length), and how many lines went.

    Starts and lengths count lines with a word; blank lines between two that go, go too.
    """
    lines = text.split("\n")
    worded = [i for i, line in enumerate(lines) if line.strip(_BLANK)]
    edges = np.zeros(len(worded) + 1, np.int64)
    for at, size in runs:
        edges[at] += 1
        edges[at + size] -= 1
    goes = np.cumsum(edges)[:-1] > 0
    gone = np.zeros(len(lines), dtype=bool)
    for i, (line, out) in enumerate(zip(worded, goes)):
        if out:
            gone[worded[i - 1] + 1 if i and goes[i - 1] else line:line + 1] = True
    return "\n".join(line for line, out in zip(lines, gone) if not out), int(gone.sum())


def remove_repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without later copies of passages; adds ``_removed``, the number of lines deleted.

    A passage is a run of whole lines with at least ``min_words`` words in
    all.  Its first copy, by ``key`` and line, stays; a document that only
    repeats others keeps an empty text.  Null keys come first.  A null text
    stays null.  Rows equal in key and text count as one document and stay
    alike.
    """
    columns = [c for c in docs.columns if c != "_removed"]
    versioned = docs.select(F.struct(*columns).alias("_row"), F.col(key).alias("key"), F.col(text).alias("text"),
                            F.xxhash64(text).alias("version"))
    slim = versioned.select("key", "version", "text")
    runs = later_copies(slim, min_words).groupBy("key", "version").agg(
        F.collect_set(F.struct("at", "size")).alias("runs"))
    runs = runs.select(F.col("key").alias("_key"), F.col("version").alias("_version"), "runs")

    @F.pandas_udf("text string, removed int")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(None, 0) if t is None else cut_lines(t, [(r["at"], r["size"]) for r in rs])
                             for t, rs in zip(texts, runs)], columns=["text", "removed"])

    marked = versioned.join(runs, F.col("key").eqNullSafe(F.col("_key")) & (F.col("version") == F.col("_version")),
                            "left")
    # Texts that stay whole are not sent to Python.
    done = marked.withColumn("cut", cut(F.when(F.col("runs").isNotNull(), F.col("text")), "runs"))
    return done.select(*[F.when(F.col("runs").isNotNull(), F.col("cut.text")).otherwise(F.col("text")).alias(c)
                         if c == text else F.col("_row")[c].alias(c) for c in columns],
                       F.coalesce("cut.removed", F.lit(0)).alias("_removed"))
