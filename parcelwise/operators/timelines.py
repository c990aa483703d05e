"""Values that change over time, and what they lead to.

A timeline is a table of ``key``, ``at`` (microseconds) and ``value``: the
value holds from ``at`` until the key's next row.  Responses that arrive over
time form one, and :func:`follow` joins two of them: where a key's value is
itself the key of another timeline, the result says what the first key led to
at every moment.

The rows of a key are looked at in order of time.  Most keys have few rows, and a
task takes all of them.  The rows of busy keys are set aside: their time is cut into
ranges at quantiles of all rows, each range of a key is worked on alone, and the
state at a range's end is handed to the next one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.operators.previous import with_previous
from parcelwise.operators.ranges import busy_keys, join_on_keys, range_index
from parcelwise.session import saved


def running_max(df: DataFrame, keys: Sequence[str], columns: Sequence[str], busy: Column | None, cuts: list[float]) -> DataFrame:
    """For every moment ``at`` of the same ``keys``, the greatest of each column so far.

    Gives one row per moment: ``<c>_now`` counts the rows of that moment, and
    ``<c>_before`` only those of earlier ones.  Nulls are passed over.  With a column a
    struct that starts with ``at``, this is the last value known.  Rows that are
    ``busy`` are split by ``cuts``; all rows of the same keys are busy, or none.
    """
    def look_back(rows: DataFrame, group: Sequence[str]) -> DataFrame:
        # Without explicit bounds, an ordered window includes all rows of the current moment.
        now = Window.partitionBy(*group).orderBy("at")
        before = now.rangeBetween(Window.unboundedPreceding, -1)
        greatest = [F.max(c).over(frame).alias(f"{c}_{when}") for when, frame in (("now", now), ("before", before)) for c in columns]
        return (rows.select(*group, "at", F.lag("at").over(now).alias("_last_at"), *greatest)
                .where(F.col("_last_at").isNull() | (F.col("_last_at") < F.col("at"))).drop("_last_at"))

    if busy is None:
        return look_back(df, keys)
    group = [*keys, "_range"]
    ranged = range_index(saved(df.where(busy), "busy-keys"), "at", cuts)
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    handed = (ranged.groupBy(*group).agg(*[F.max(c).alias(c) for c in columns])
              .select(*group, *[F.max(c).over(earlier).alias(f"{c}_handed") for c in columns]))
    split = join_on_keys(look_back(ranged, group), handed, group).select(
        *keys, "at", *[F.greatest(f"{c}_{when}", f"{c}_handed").alias(f"{c}_{when}") for when in ("now", "before") for c in columns])
    return look_back(df.where(~busy), keys).unionByName(split)


def busy_rows(df: DataFrame, key: str, cuts: list[float]) -> Column | None:
    """The condition for rows of ``df`` whose ``key`` is busy, or None when no key is."""
    hashes = busy_keys(df, key, len(cuts) + 1)
    return F.hash(key).isin(hashes) if hashes else None


def latest_known(responses: DataFrame, key: str, order: str, value: str | Column, cuts: list[float]) -> DataFrame:
    """The timeline of the response with the greatest ``order`` among those there are so far.

    ``responses`` has ``at`` and is cheap to read again.  A response that arrives
    after one of greater ``order`` never counts, and of those that arrive together only
    the greatest does.  Nor does one that repeats the value before it.
    """
    value = F.col(value) if isinstance(value, str) else value
    rows = responses.where(F.col(order).isNotNull()).select(
        F.col(key).alias("key"), "at", F.struct(F.col(order).alias("order"), "at", value.alias("value")).alias("best"))
    return (running_max(rows, ["key"], ["best"], busy_rows(rows, "key", cuts), cuts)
            .where(F.col("best_before").isNull() | ~F.col("best_now.value").eqNullSafe(F.col("best_before.value")))
            .select("key", "at", F.col("best_now.value").alias("value")))


def values_at(moments: DataFrame, timeline: DataFrame, cuts: list[float]) -> DataFrame:
    """Each of the ``moments`` (``key`` and ``at``) with the ``value`` its key has then; keys without a value yet are left out."""
    states = timeline.select("key", "at", F.struct("at", "value").alias("state"))
    rows = moments.select("key", "at", F.col("at").alias("asked")).unionByName(states, allowMissingColumns=True)
    return (running_max(rows, ["key"], ["asked", "state"], busy_rows(rows, "key", cuts), cuts)
            .where((F.col("asked_now") == F.col("at")) & F.col("state_now").isNotNull())
            .select("key", "at", F.col("state_now.value").alias("value")))


def follow(first: DataFrame, second: DataFrame, cuts: list[float]) -> DataFrame:
    """What each key of ``first`` leads to: the value that ``second`` has for its value.

    Both are timelines that are cheap to read again.  The result changes when
    a key changes to another value, and when ``second`` changes for the value it has
    then.  It is null while the key has no value or ``second`` does not know it.
    """
    busy, busy_links = (busy_keys(timeline, "key", len(cuts) + 1) for timeline in (first, second))
    turns = running_max(first.select("key", "at", F.struct("at", "value").alias("held")), ["key"], ["held"],
                        F.hash("key").isin(busy) if busy else None, cuts)
    taken = F.struct(F.col("held_now.value").alias("link"), F.lit(True).alias("holds"))
    left = F.struct(F.col("held_before.value").alias("link"), F.lit(False).alias("holds"))
    moved = F.col("held_before").isNotNull() & ~F.col("held_before.value").eqNullSafe(F.col("held_now.value"))
    held = (turns.select("key", "at", F.explode(F.when(moved, F.array(taken, left)).otherwise(F.array(taken))).alias("turn"))
            .select("key", "turn.link", "at", F.struct("at", "turn.holds").alias("held")))

    # Every value that a key ever has brings its own changes, which count while the key has it.
    links = first.select("key", F.col("value").alias("link")).where(F.col("link").isNotNull()).distinct()
    states = second.select(F.col("key").alias("link"), "at", F.struct("at", "value").alias("state")).join(links, "link")
    return (running_max(held.unionByName(states, allowMissingColumns=True), ["key", "link"], ["held", "state"],
                        F.hash("key").isin(busy) | F.hash("link").isin(busy_links) if busy or busy_links else None, cuts)
            .where("held_now.holds").select("key", "at", F.col("state_now.value").alias("value")))


def periods(timeline: DataFrame, cuts: list[float]) -> DataFrame:
    """Unbroken periods of one value: ``key``, ``valid_from``, ``valid_to`` and ``value``.

    A row that repeats the value before it starts no period.  ``valid_to`` is
    null for a key's last period.  ``timeline`` is cheap to read again.
    """
    def starts(rows: DataFrame) -> DataFrame:
        return rows.where(~F.col("has_previous") | ~F.col("value").eqNullSafe(F.col("previous_value")))

    busy = busy_rows(timeline, "key", cuts)
    in_order = Window.partitionBy("key").orderBy("at")
    calm = timeline if busy is None else timeline.where(~busy)
    found = (starts(calm.select("*", F.lag("value").over(in_order).alias("previous_value"),
                                F.lag(F.lit(True), 1, False).over(in_order).alias("has_previous")))
             .select("key", "value", "at", F.lead("at").over(in_order).alias("until")))
    if busy is not None:
        split = starts(with_previous(saved(timeline.where(busy), "busy-keys"), ["key"], "at", ["value"], cuts=cuts))
        ends = with_previous(split.select("key", "value", "at", (-F.col("at")).alias("back")), ["key"], "back", ["at"],
                             cuts=sorted(-cut for cut in cuts))
        found = found.unionByName(ends.select("key", "value", "at", F.col("previous_at").alias("until")))
    return found.select("key", F.timestamp_micros("at").alias("valid_from"), F.timestamp_micros("until").alias("valid_to"), "value")
