"""Quality rules with a verdict per host.

Every document is measured against text rules.  A host (site, feed or other
source of documents) whose documents fail often is probably bad as a whole,
but a host with three documents says little.  So the failure rates of all
hosts are taken as draws from one beta distribution, fitted to the observed
rates, and each host's rate is shrunk towards that prior: small hosts stay
near the average, large ones keep their own rate.  The verdict of a host is
joined back to its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelwise.session import saved
from parcelwise.llm.words import text_slices

SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# A host is rejected when its shrunk failure rate is above this.
MAX_HOST_RATE = 0.5


def count_texts(texts) -> np.ndarray:
    """The five counts of ``COUNTS`` for each text of a slice, as columns."""
    out = np.zeros((texts.count, len(COUNTS)), dtype=np.int64)
    out[:, 0] = texts.n_words
    out[:, 1] = texts.per_text(texts.is_word & ((texts.data & 0xC0) != 0x80))
    out[:, 2] = texts.per_text(_IS_SYMBOL[texts.data])

    text, starts, ends = texts.lines()
    worded = np.searchsorted(texts.starts, ends) > np.searchsorted(texts.starts, starts)
    text, starts, ends = text[worded], starts[worded], ends[worded]
    keys = np.empty(len(text), dtype=[("text", np.int64), ("line", np.uint64)])
    keys["text"], keys["line"] = text, texts.hashes(starts, ends)
    distinct = np.unique(keys)["text"]
    out[:, 3] = (np.bincount(text, minlength=texts.count)
                 - np.bincount(distinct, minlength=texts.count))

    first, windows = texts.windows(3)
    order = np.lexsort((windows, texts.text_of_word[first]))
    text, windows = texts.text_of_word[first][order], windows[order]
    same = (text[1:] == text[:-1]) & (windows[1:] == windows[:-1])
    repeated = np.zeros(len(first), dtype=bool)
    repeated[1:] |= same
    repeated[:-1] |= same
    covered = np.zeros(len(texts.starts), dtype=bool)
    at = first[order][repeated]
    for i in range(3):
        covered[at + i] = True
    out[:, 4] = np.bincount(texts.text_of_word[covered], minlength=texts.count)
    return out


def count_rules(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with its text replaced by the rule counts of the whole text.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words inside three-word windows that occur more than
    once).  A null text counts as empty.
    """
    kept = [c for c in docs.columns if c != text]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [count_texts(t) for t in text_slices(part.column(part.schema.get_field_index(text)))]
            table = np.concatenate(found) if found else np.zeros((0, len(COUNTS)), dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column(part.schema.get_field_index(c)) for c in kept]
                + [pa.array(table[:, i]) for i in range(len(COUNTS))], names=kept + COUNTS)

    schema = T.StructType([docs.schema[c] for c in kept]
                          + [T.StructField(c, T.LongType()) for c in COUNTS])
    return docs.select(*kept, text).mapInArrow(batches, schema)


def shrunk_host_rates(counted: DataFrame, host: str, failed: str) -> DataFrame:
    """One row per host with its failure rate shrunk by an empirical beta prior.

    The prior ``Beta(a, b)`` matches the mean of the failure rate over all
    documents and the variance between hosts beyond what chance explains.
    When hosts differ no more than chance does, the prior gets the weight of
    a typical host, so that no host is judged by noise.
    """
    hosts = counted.groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("documents"), F.sum(F.col(failed).cast("long")).alias("failures"))
    n, k = F.col("documents"), F.col("failures")
    row = hosts.agg(F.sum(n).alias("n"), F.sum(k).alias("k"), F.count(F.lit(1)).alias("hosts"),
                    F.sum(n * n).alias("nn"), F.sum(k * k / n).alias("kk")).first()
    total, count = row["n"] or 0, row["hosts"] or 0
    mean = (row["k"] or 0) / total if total else 0.0
    # Sum over hosts of n (rate - mean)^2, against its expectation without any difference.
    spread = (row["kk"] or 0.0) - total * mean * mean
    room = mean * (1 - mean)
    freedom = total - row["nn"] / total if total else 0.0
    between = (spread - (count - 1) * room) / freedom if freedom > 0 else 0.0
    typical = total / count if count else 1.0
    strength = room / between - 1 if between > 0 and room > between else typical
    strength = min(max(strength, 1.0), max(typical, 1.0))
    return hosts.select("host", "documents", "failures",
                        ((k + strength * mean) / (n + strength)).alias("host_rate"))


def judge_documents(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    host: str = "source", min_words: int = MIN_WORDS,
                    max_repeat_percent: int = MAX_REPEAT_PERCENT,
                    max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Rule counts, the rule verdict and the host's verdict for every document.

    ``base_failed`` holds for texts of fewer than ``min_words`` words or with
    more than ``max_repeat_percent`` percent repeated words.  ``kept`` is
    false for those and for all documents of a rejected host.  Rows without a
    host share one host; repeated rows are judged alike and all returned.
    """
    slim = docs.select(F.col(key).alias("key"), F.col(host).alias("site"), F.col(text).alias("text"))
    counted = count_rules(slim).withColumn(
        "base_failed", (F.col("n_words") < min_words)
        | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    counted = saved(counted, "rule-counts")
    # Read back from a table, so that Spark can split a large host in the join below.
    rates = saved(shrunk_host_rates(counted, "site", "base_failed").select("host", "host_rate"), "host-rates")
    return (counted.join(rates, F.col("site").eqNullSafe(F.col("host")), "left")
            .select(F.col("key").alias(key), *COUNTS, "base_failed",
                    (~F.col("base_failed") & (F.col("host_rate") <= max_host_rate)).alias("kept"),
                    "host_rate"))
