"""Exact nearest vectors by inner product, with a vector-approximation file.

Vectors are stored in blocks, each with a coarse copy whose components are
rounded to one of a few cells.  The coarse copy bounds every score from above,
so a block is first scanned coarsely; exact vectors are then read in the order
of their bounds, until the ``k``-th best exact score is at least the next
bound.  Nothing after that point can enter the result, so it is exact.

The query set is itself a table that grows with the data, so it is blocked as
well: each task scans one block of vectors for one block of queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.session import saved

VECTORS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 1024
# Cells per component in the coarse copy (four bits).
CELLS = 16
# Exact vectors read at a time.
READ = 64


def quantised(vector: Column, scale: float) -> Column:
    """``floor(scale * x)`` of each component; null when any is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _pack(group: pd.DataFrame) -> pd.DataFrame:
    matrix = np.array(group["cells"].tolist(), dtype=np.int64).reshape(len(group), -1)
    return pd.DataFrame({"block": group["block"].iloc[:1], "dims": group["dims"].iloc[:1],
                         "ids": [group["id"].to_numpy(dtype=np.int64).tobytes()],
                         "matrix": [matrix.tobytes()]})


def _packed(vectors: DataFrame, blocks: int) -> DataFrame:
    """One row per block and vector length, holding ids and components as bytes."""
    return (vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
            .withColumn("dims", F.size("cells")).groupBy("block", "dims")
            .applyInPandas(_pack, "block int, dims int, ids binary, matrix binary"))


def scan(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
         k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best of ``vectors`` for each query, other than the query itself, as
    (query id, id, score); equal scores prefer smaller ids."""
    low = vectors.min(axis=0) if len(vectors) else np.zeros(queries.shape[1], np.int64)
    width = np.maximum(1, -(-(np.ptp(vectors, axis=0) + 1) // CELLS))
    centre = low + (vectors - low) // width * width + (width - 1) / 2
    error = np.sqrt(((vectors - centre) ** 2).sum(axis=1))
    norms = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
    bounds = queries.astype(float) @ centre.T + norms[:, None] * error
    bounds += 1e-6 * (1 + np.abs(bounds))
    found = []
    for query_id, query, bound in zip(query_ids, queries, bounds):
        bound[ids == query_id] = -np.inf
        ready = min(len(ids), 4 * k)
        order = np.argpartition(-bound, ready - 1)[:ready] if ready < len(ids) else np.arange(len(ids))
        scores = vectors[order] @ query
        scores_ids = ids[order]
        own = scores_ids != query_id
        scores, scores_ids = scores[own], scores_ids[own]
        if ready < len(ids):
            # The exact kth score so far; only vectors whose bound reaches it can matter.
            kth = np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf
            bound[order] = -np.inf
            rest = np.flatnonzero(bound >= kth)
            rest = rest[np.argsort(-bound[rest])]
            for at in range(0, len(rest), READ):
                read = rest[at:at + READ]
                if bound[read[0]] < kth:
                    break
                scores = np.concatenate([scores, vectors[read] @ query])
                scores_ids = np.concatenate([scores_ids, ids[read]])
                if len(scores) >= k:
                    kth = np.partition(scores, -k)[-k]
        best = np.lexsort((scores_ids, -scores))[:k]
        found.append((np.full(len(best), query_id), scores_ids[best], scores[best]))
    return tuple(np.concatenate(part) for part in zip(*found))


def nearest_vectors(vectors: DataFrame, is_query: Column, key: str = "vec_id",
                    vector: str = "embedding", k: int = 20, scale: float = 64.0) -> DataFrame:
    """For each row where ``is_query`` holds, the ``k`` rows with the highest scores.

    The score is the inner product of the components quantised to
    ``floor(scale * x)``.  Returns ``query_id``, ``rank`` from 1, ``key`` and
    ``score``; equal scores go to the smaller key.  A vector that is null or
    holds a null or non-finite component takes no part, vectors are compared
    with those of their own length, and of rows that repeat a key the smallest
    vector counts.  With fewer than ``k`` other rows all are returned.
    """
    cells = saved(vectors.select(F.col(key).cast("long").alias("id"), is_query.alias("asks"),
                                 quantised(F.col(vector), scale).alias("cells"))
                  .where(F.col("cells").isNotNull() & F.col("id").isNotNull())
                  .groupBy("id").agg(F.min("cells").alias("cells"), F.max("asks").alias("asks")),
                  "vector-cells")
    size = cells.agg(F.count(F.lit(1)).alias("all"), F.count_if("asks").alias("queries")).first()
    query_blocks = -(-size["queries"] // QUERIES_PER_BLOCK) or 1
    stored = _packed(cells, -(-size["all"] // VECTORS_PER_BLOCK) or 1).withColumn(
        "asked", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    asked = _packed(cells.where("asks"), query_blocks).select(
        F.col("block").alias("asked"), "dims", F.col("ids").alias("query_ids"),
        F.col("matrix").alias("queries"))

    def answer(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples():
                ids, query_ids = (np.frombuffer(x, np.int64) for x in (row.ids, row.query_ids))
                found = scan(ids, np.frombuffer(row.matrix, np.int64).reshape(len(ids), -1),
                             query_ids, np.frombuffer(row.queries, np.int64).reshape(len(query_ids), -1), k)
                yield pd.DataFrame(dict(zip(("query_id", "id", "score"), found)))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (stored.join(asked, ["asked", "dims"])
            .select("ids", "matrix", "query_ids", "queries")
            .mapInPandas(answer, "query_id long, id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
