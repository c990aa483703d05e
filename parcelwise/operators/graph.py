"""Connected components of a link table, in a number of rounds that grows with the logarithm of its size.

Every round replaces links by links to smaller nodes.  A large-star step links
the larger neighbours of each node to the smallest one; a small-star step
links each node and its smaller neighbours to the smallest one.  Long chains
halve, and in the end every node links straight to the smallest node of its
component.  Each step is a pre-aggregated ``min`` and a join, written to the
shared work folder, so a lost executor recomputes at most one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.session import saved


def _with_smallest(links: DataFrame) -> DataFrame:
    """Adds ``low``: the smallest of ``src`` and all nodes it links to."""
    low = links.groupBy(F.col("src").alias("_src")).agg(F.min("dst").alias("low"))
    return links.join(low, F.col("src") == F.col("_src")).select(
        "src", "dst", F.least("src", "low").alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return (_with_smallest(both).where(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` lead from larger to smaller nodes."""
    pairs = F.array(F.struct(F.col("src").alias("src"), F.col("low").alias("dst")),
                    F.struct(F.col("dst").alias("src"), F.col("low").alias("dst")))
    return (_with_smallest(links).select(F.explode(pairs).alias("link")).select("link.*")
            .where(F.col("src") != F.col("dst")).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links``; a component is named by its smallest node.

    ``links`` has columns ``src`` and ``dst`` of one type and is used in both
    directions.  Links with a null end are left out; a node linked only to
    itself is a component of its own.
    """
    given = links.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    current = saved(given.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
                    .distinct(), "links")
    alone = current.where(F.col("src") == F.col("dst")).select(F.col("src").alias("node"))
    current = current.where(F.col("src") != F.col("dst"))
    state = None
    while True:
        current = saved(_small_star(_large_star(current)), "links")
        row = current.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("src", "dst")).alias("all")).first()
        if (row["n"], row["all"]) == state:
            break
        state = row["n"], row["all"]
    members = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    roots = (current.select(F.col("dst").alias("node")).distinct()
             .withColumn("component", F.col("node")))
    found = members.unionByName(roots)
    return found.unionByName(alone.join(found, "node", "left_anti").withColumn("component", F.col("node")))
