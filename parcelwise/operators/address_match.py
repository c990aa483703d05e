"""The known address that a mistyped one means, by edit distance.

Two texts within a few edits still share most of their three-letter pieces:
an edit changes three at most.  Of each text only its rarest pieces are looked
up, one more than the edits can change, and together with the digits of the
address they leave few candidates.  Those are then compared letter by letter.
How rare a piece is only decides how much there is to compare, not the result.

Pieces are taken from the text without its digits, since equal digits are asked
for anyway.  Most mistyped addresses have a single edit, for which fewer and
rarer pieces do; only addresses without such a match are looked up by more.
"""

from __future__ import annotations

import zlib
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.functions.text import normalized_part
from parcelwise.session import saved

PIECE = 3
# Pieces are counted by a checksum of this many values.
SLOTS = 1 << 16


def rarest_pieces(text: str, counts: np.ndarray, most: int) -> list[str]:
    """The ``most`` rarest pieces of ``text``, the rarest first."""
    pieces = {text[i:i + PIECE] for i in range(len(text) - PIECE + 1)}
    return sorted(pieces, key=lambda p: (counts[zlib.crc32(p.encode()) % SLOTS], p))[:most]


def _piece_counts(texts: DataFrame) -> np.ndarray:
    """How often pieces of each checksum occur in ``letters``, as ``SLOTS`` numbers."""
    size = F.length("letters")
    places = F.when(size >= PIECE, F.sequence(F.lit(1), size - (PIECE - 1)))
    piece = F.substring("letters", F.col("_at"), F.lit(PIECE))
    found = (texts.select("letters", F.explode(places).alias("_at"))
             .groupBy((F.crc32(piece.cast("binary")) % SLOTS).alias("slot")).agg(F.count(F.lit(1)).alias("n")))
    counts = np.zeros(SLOTS, np.int64)
    for slot, n in found.collect():
        counts[slot] = n
    return counts


def closest_addresses(typed: DataFrame, known: DataFrame, max_edits: int = 2) -> DataFrame:
    """For each distinct ``typed_address``, the closest ``full_address`` of ``known`` as ``matched_address``.

    ``edits`` counts the characters to insert, delete or replace, at most
    ``max_edits``; case and extra white space don't count.  Both must have the
    same digits in the same order, so a house number never changes.  Ties go to
    the first address in code-point order; typed addresses without a match, and
    nulls, are left out.
    """
    letters = F.regexp_replace("text", "[0-9]", "")
    typed = saved(typed.select("typed_address").where("typed_address IS NOT NULL").distinct()
                  .withColumn("text", normalized_part(F.col("typed_address"))), "typed-addresses")
    known = saved(known.select("full_address").where("full_address IS NOT NULL").distinct()
                  .withColumn("text", normalized_part(F.col("full_address")))
                  .groupBy("text").agg(F.min("full_address").alias("full_address"))
                  .withColumn("letters", letters), "known-addresses")
    counts = known.sparkSession.sparkContext.broadcast(_piece_counts(known))

    @F.pandas_udf("array<string>")
    def rarest(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: rarest_pieces(text, counts.value, PIECE * max_edits + 1))

    def with_pieces(texts: DataFrame, name: str) -> DataFrame:
        return saved(texts.withColumn("pieces", rarest("letters")).drop("letters")
                     .withColumn("digits", F.regexp_replace("text", "[^0-9]", "")), name)

    def filed(texts: DataFrame, edits: int) -> DataFrame:
        # Texts that have no more pieces than edits could change also meet at an empty one.
        most = PIECE * edits + 1
        looked_up = F.when(F.size("pieces") >= most, F.slice("pieces", 1, most)).otherwise(F.array_append("pieces", F.lit("")))
        return texts.withColumn("piece", F.explode(looked_up)).drop("pieces")

    known = with_pieces(known, "known-pieces")
    open_texts = with_pieces(typed.select("text").distinct().withColumn("letters", letters), "typed-pieces")
    matches = []
    for most_edits in range(min(1, max_edits), max_edits + 1):
        t, k = filed(open_texts, most_edits).alias("t"), filed(known, most_edits).alias("k")
        near = F.abs(F.length("t.text") - F.length("k.text")) <= most_edits
        edits = F.levenshtein("t.text", "k.text", most_edits)
        matches.append(saved(
            t.join(k, (F.col("t.digits") == F.col("k.digits")) & (F.col("t.piece") == F.col("k.piece")) & near)
            .select("t.text", F.struct(edits.alias("edits"), "k.full_address").alias("match"))
            .where("match.edits >= 0").groupBy("text").agg(F.min("match").alias("match")), "closest-addresses"))
        open_texts = open_texts.join(matches[-1], "text", "left_anti")
    best = reduce(DataFrame.unionByName, matches)
    return typed.join(best, "text").select("typed_address", F.col("match.full_address").alias("matched_address"),
                                           F.col("match.edits").alias("edits"))
