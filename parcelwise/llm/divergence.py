"""How far the sources of each language differ in their words, by cubes of work.

Every pair of sources is compared over every common word of their language.
The work forms a cube: two axes are blocks of sources, the third is blocks of
words.  A task owns one cell.  It gets the slices of both source blocks for its
word block, works out what these words add to the divergence of each pair, and
the parts of a pair are then added up along the word axis.  No task holds all
words of a source or all sources of a word.

Shares are integers in billionths and every step is exact, so the result does
not depend on how rows are dealt out.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.session import saved

# A word counts when this many documents of its language have it.
MIN_DOCS = 10
# Words reported for each source.
TOP_TERMS = 10
# Sources and words of one cell, on each axis.
GROUPS_PER_BLOCK = 64
TERMS_PER_BLOCK = 16_384

# Different words that a task counts before it hands the counts on.
_HELD = 1_000_000
# Bytes of a text that are cut into words at a time.
_CUT = 1 << 22
# Makes A-Z small and turns all that is no part of a word into spaces.
_TERM_BYTES = bytes(b if b >= 0x80 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, a part of it at a time."""
    text = text.translate(_TERM_BYTES)
    at = 0
    while at < len(text):
        end = text.find(b" ", at + _CUT)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def _count_terms(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each word in each group, as far as a task has seen them."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (words, docs) in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(words), pa.string()), pa.array([source] * len(words), pa.string()),
                 pa.array(list(words), pa.binary()).cast(pa.string()), pa.array(list(words.values()), pa.int64()),
                 pa.array(list(map(docs.__getitem__, words)), pa.int64())],
                names=["lang", "source", "term", "n", "docs"])
        counts.clear()

    held = 0
    for part in parts:
        langs, sources, texts = part.columns
        for lang, source, text in zip(langs.to_pylist(), sources.to_pylist(), texts):
            words, docs = counts[lang, source]
            held -= len(words)
            different: set[bytes] = set()
            for terms in _terms(text.as_py()):
                words.update(terms)
                different.update(terms)
            docs.update(different)
            held += len(words)
            if held > _HELD:
                yield from counted()
                held = 0
    yield from counted()


def count_terms(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Per ``lang``, ``source`` and ``term``: its occurrences ``n`` and how many ``docs`` have it."""
    return (docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("")), F.coalesce(F.col(source).cast("string"), F.lit("")),
                        F.coalesce(F.col(text), F.lit("")).cast("binary"))
            .mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _share(count: Column, total: Column, kinds: Column) -> Column:
    """``1 + floor(10^9 (count + 2) / (total + 2 kinds))``, by long division in 64 bits."""
    whole = F.greatest(total + 2 * kinds, F.lit(1))
    share, left = F.lit(0), count + 2
    for _ in range(3):
        share = share * 1000 + F.call_function("div", left * 1000, whole)
        left = left * 1000 % whole
    return share + 1


def _part(p: Column, q: Column) -> Column:
    """What a word of shares ``p`` and ``q`` adds to a divergence."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _shares(rows: pd.DataFrame, size: int) -> np.ndarray:
    """One row of word shares for each source; words that it lacks have its least share."""
    out = np.repeat(rows["least"].to_numpy(np.int64)[:, None], size, axis=1)
    for row, places, shares in zip(out, rows["places"], rows["shares"]):
        if places is not None:
            row[places] = shares
    return out


def _compare(cell: pd.DataFrame) -> pd.DataFrame:
    """What the words of one cell add to the divergence of every pair of its sources."""
    size = int(cell["size"].iloc[0])
    low, high = cell["low"].iloc[0], cell["high"].iloc[0]
    left, right = cell[cell["group_block"] == low], cell[cell["group_block"] == high]
    p, q = _shares(left, size), _shares(right, size)
    names, others = left["source"].to_numpy(object), right["source"].to_numpy(object)
    out = []
    for i, name in enumerate(names):
        apart = p[i] - q
        value = (apart * apart // (p[i] + q)).sum(axis=1)
        keep = others != name
        out.append(pd.DataFrame({"source": name, "item": others[keep], "value": value[keep]}))
    pairs = pd.concat(out)
    if low != high:
        pairs = pd.concat([pairs, pairs.rename(columns={"source": "item", "item": "source"})])
    return pairs.assign(lang=cell["lang"].iloc[0])[["lang", "source", "item", "value"]]


def audit_sources(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                  min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Divergence of every pair of sources of a language, and the words that mark out each source.

    A word is a run of letters A to Z, read as small ones, and of characters
    beyond ASCII; it counts when ``min_docs`` documents of the language have
    it.  Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and
    ``rank``: ``part`` is ``pair`` for each other source as ``item``, or
    ``term`` for the ``top_terms`` words that the source uses more than its
    language does.  Null languages, sources and texts count as empty strings.
    A source without words is compared too; in a language without common
    words every value is 0.  An empty table gives no rows.
    """
    counts = saved(count_terms(docs, text, lang, source), "term-counts")

    # Each common word has a block and a place in it.  Small tables are read back, so that joins
    # know their size and a language with many rows can be split.
    common = saved(counts.groupBy("lang", "term").agg(F.sum("n").alias("all_n"), F.sum("docs").alias("docs"))
                   .where(F.col("docs") >= min_docs).drop("docs"), "common-terms")
    langs = saved(common.groupBy("lang").agg(F.count(F.lit(1)).alias("kinds"), F.sum("all_n").alias("lang_total")),
                  "term-languages")
    term_blocks = F.greatest(F.lit(1), F.ceil(F.col("kinds") / TERMS_PER_BLOCK)).cast("int")
    in_block = Window.partitionBy("lang", "term_block")
    terms = saved(common.join(langs, "lang")
                  .select("lang", "term", "all_n", F.pmod(F.xxhash64("term"), term_blocks).cast("int").alias("term_block"))
                  .withColumn("place", F.row_number().over(in_block.orderBy("term")) - 1), "term-places")
    sizes = terms.groupBy("lang", "term_block").agg(F.count(F.lit(1)).alias("size"))
    counts = saved(counts.drop("docs").join(terms, ["lang", "term"]), "common-counts")

    # Every source of every language, also those without a common word.
    by_name = Window.partitionBy("lang").orderBy("source")
    groups = saved(
        docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("lang"),
                    F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source")).distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left").na.fill(0, ["total", "kinds", "lang_total"])
        .withColumn("group_block", F.floor((F.row_number().over(by_name) - 1) / GROUPS_PER_BLOCK).cast("int"))
        .withColumn("group_blocks", F.ceil(F.count(F.lit(1)).over(Window.partitionBy("lang")) / GROUPS_PER_BLOCK).cast("int"))
        .withColumn("term_blocks", term_blocks), "source-groups")

    shares = (counts.join(groups.select("lang", "source", "total", "kinds", "lang_total"), ["lang", "source"])
              .withColumn("share", _share(F.col("n"), F.col("total"), F.col("kinds"))))
    slices = (shares.groupBy("lang", "source", "term_block")
              .agg(F.collect_list(F.struct("place", "share")).alias("held"))
              .select("lang", "source", "term_block", F.col("held.place").alias("places"),
                      F.col("held.share").alias("shares")))
    partner = F.explode(F.sequence(F.lit(0), F.col("group_blocks") - 1))
    cells = (groups.withColumn("least", _share(F.lit(0), F.col("total"), F.col("kinds")))
             .withColumn("term_block", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)))
             .join(slices, ["lang", "source", "term_block"], "left").join(sizes, ["lang", "term_block"], "left")
             .na.fill(0, ["size"]).withColumn("partner", partner)
             .select("lang", "source", "term_block", "group_block", "least", "size", "places", "shares",
                     F.least("group_block", "partner").alias("low"), F.greatest("group_block", "partner").alias("high")))
    pairs = (cells.groupBy("lang", "low", "high", "term_block")
             .applyInPandas(_compare, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    marked = (shares.withColumn("of_lang", _share(F.col("all_n"), F.col("lang_total"), F.col("kinds")))
              .where(F.col("share") > F.col("of_lang"))
              .select("lang", "source", F.col("term").alias("item"), _part(F.col("share"), F.col("of_lang")).alias("value")))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).withColumn("rank", F.row_number().over(best)).select(columns)
            .unionByName(marked.withColumn("part", F.lit("term")).withColumn("rank", F.row_number().over(best))
                         .where(F.col("rank") <= top_terms).select(columns)))
