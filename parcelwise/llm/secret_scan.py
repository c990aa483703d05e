"""Secrets in texts: fixed formats, and random strings found by Markov models.

Fixed formats (assignments to secret-sounding names, access keys, long hex
strings) are matched by patterns.  Other keys have no format, but they are
random: the chance of each character does not depend on the one before.  Two
character Markov models, one of random strings and one of ordinary
identifiers, are compared by the log of their likelihood ratio.  Both are
trained on the corpus itself: strings inside pattern matches are the labelled
random ones, all other long strings the ordinary ones.

Everything is built from SQL functions.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.session import saved

_NAME = r"(?i:password|passwd|secret|token|api_?key)"
_VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# The looks ahead and behind only spare attempts that cannot match.
ASSIGN = "(?=[pstaPSTA])" + _NAME + _VALUE
# Shorter matches of these two would be dropped, and never hide a longer one.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{16,}"
MIN_VALUE = 12
# Strings that the models judge.
STRING = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}"
KINDS = ("assign", "access", "hex", "random")

# Character codes from "+" to "z" index the models.
_FIRST, _CODES = ord("+"), ord("z") - ord("+") + 1
_ALPHABET = 65
# Log-likelihood ratio from which a string counts as random: per string and per character.
MIN_RATIO = 12.0
MIN_RATIO_PER_CHAR = 0.5


def matches(df: DataFrame, text: str, pattern: str, out: str, kind: int,
            keep=lambda match: F.lit(True)) -> DataFrame:
    """Adds ``out``: the kept leftmost matches as (start, kind, end, value) in code points.

    The pieces between matches give the positions, so a text is searched
    twice at most, and only once when it has no match.
    """
    found = df.withColumn("_found", F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    pieces = F.when(F.size("_found") > 0, F.split(text, pattern, -1))
    kind_of = "array<struct<start:int,kind:int,end:int,value:string>>"

    def step(done: Column, at: Column) -> Column:
        value = F.element_at("_found", at)
        start = done["at"] + F.length(F.element_at("_pieces", at))
        end = start + F.length(value)
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                        value.alias("value"))
        return F.struct(end.alias("at"), F.when(keep(value), F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).cast(kind_of).alias("spans"))

    empty = F.array().cast(kind_of)
    spans = F.when(F.size("_found") > 0, F.aggregate(
        F.sequence(F.lit(1), F.size("_found")),
        F.struct(F.lit(0).alias("at"), empty.alias("spans")), step)["spans"]).otherwise(empty)
    return found.withColumn("_pieces", pieces).withColumn(out, spans).drop("_found", "_pieces")


def _codes(value: Column, at: Column) -> Column:
    """Index of the characters at ``at`` and after it in the pair table."""
    return ((F.ascii(F.substring(value, at, 1)) - _FIRST) * _CODES
            + F.ascii(F.substring(value, at + 1, 1)) - _FIRST)


def _pairs(value: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(value) - 1), lambda at: _codes(value, at))


def train_ratios(strings: DataFrame) -> list[float]:
    """Log of random over ordinary chance for every pair of characters.

    ``strings`` has ``value`` and the label ``random``.  A model's chance of the
    next character is its share after the character before, mixed with its
    share overall; the latter weighs as much as an average character's row.
    Characters that ordinary strings hardly have stay unlikely that way, even
    if the only ones with them are random strings that no pattern labelled.
    The counts cover all strings; only the table of pairs reaches the driver.
    """
    counts = (strings.select("random", F.explode(_pairs(F.col("value"))).alias("pair"))
              .groupBy("random", "pair").count().collect())

    def chances(label: bool) -> list[float]:
        pair = {r["pair"]: r["count"] for r in counts if r["random"] == label}
        before, after = [0] * _CODES, [0] * _CODES
        for code, n in pair.items():
            before[code // _CODES] += n
            after[code % _CODES] += n
        total = sum(before)
        row = total / _ALPHABET + 1
        overall = [(n + 1) / (total + _ALPHABET) for n in after]
        return [(pair.get(code, 0) + row * overall[code % _CODES]) / (before[code // _CODES] + row)
                for code in range(_CODES * _CODES)]

    return [math.log(r / o) for r, o in zip(chances(True), chances(False))]


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 min_ratio: float = MIN_RATIO,
                 min_ratio_per_char: float = MIN_RATIO_PER_CHAR) -> DataFrame:
    """One row per row of ``docs``: ``key`` and ``spans``, all secrets found.

    ``spans`` is an array of (start, kind, end), with kind an index into
    ``KINDS``, sorted by start and then kind; positions count code points and
    ends are exclusive.  Matches of one pattern do not overlap; spans of the
    models overlap no pattern match.  A null text has no spans.
    """
    read = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    read = matches(read, "text", ASSIGN, "assign", 0,
                   lambda match: F.length(F.regexp_extract(match, ASSIGN, 1)) >= MIN_VALUE)
    read = matches(read, "text", ACCESS, "access", 1)
    read = matches(read, "text", HEX, "hex", 2)
    read = matches(read, "text", STRING, "strings", 3)
    found = saved(read.select("key", F.concat("assign", "access", "hex").alias("base"), "strings"),
                  "secret-strings")
    labelled = F.transform("strings", lambda s: F.struct(
        s["value"].alias("value"), F.exists("base", lambda b: (b["start"] < s["end"])
                                            & (s["start"] < b["end"])).alias("random")))
    ratios = F.from_json(F.lit(json.dumps(train_ratios(
        found.select(F.explode(labelled).alias("s")).select("s.*")))), "array<double>")

    def is_random(s: Column) -> Column:
        ratio = F.aggregate(_pairs(s["value"]), F.lit(0.0), lambda total, code: total + ratios[code])
        return (ratio >= min_ratio) & (ratio >= min_ratio_per_char * F.length(s["value"]))

    more = F.filter("strings", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"])
                                                   & (s["start"] < b["end"])) & is_random(s))
    spans = F.transform(F.array_sort(F.concat("base", more)), lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return found.select(F.col("key").alias(key), spans.alias("spans"))


def count_of(kind: str) -> Column:
    """How many of a row's ``spans`` are of ``kind``."""
    # The function for each span takes one argument: a second one would be its place in the array.
    return F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")
