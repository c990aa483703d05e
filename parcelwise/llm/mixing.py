"""Mixing sources to target weights that change over the course of training.

Each source has a weight schedule: a piecewise-linear weight over training
time from 0 to 1.  The integral of a schedule is the source's share of the
mix.  The words that a source has delivered by time ``t`` follow the integral
up to ``t``, so inverting that curve at a document's place in its source's
queue gives the time at which the document is due.  Sorting all sources'
documents by that time yields the training order.

A source's queue is its documents in the order of a keyed hash, repeated as
often as its target asks for.  No source is cut to fit one task: the queue is
summed per hash range, and only documents of one range meet in one window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.session import saved

WORD = r"[^\x20\x09-\x0D]+"
# Hash ranges that a source's queue is cut into (a power of two).
RANGES_LOG2 = 12

Schedule = Sequence[tuple[float, float]]
# A steady source, one that grows over training, and one that fades out; the
# mean weights are 5, 2 and 1.
CURRICULUM: tuple[Schedule, ...] = (
    ((0.0, 5.0), (1.0, 5.0)),
    ((0.0, 1.0), (1.0, 3.0)),
    ((0.0, 1.5), (1.0, 0.5)),
)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _integral(schedule: Schedule) -> float:
    return sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]))


def _due(schedule: Schedule, share: Column) -> Column:
    """The time by which the schedule has delivered ``share`` (0 to 1) of its total."""
    total, done = _integral(schedule), 0.0
    pieces = []
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]):
        area = (t1 - t0) * (w0 + w1) / 2
        if area > 0:
            rest = F.greatest(share * F.lit(total) - F.lit(done), F.lit(0.0))
            slope = (w1 - w0) / (t1 - t0)
            root = F.sqrt(F.greatest(F.lit(w0 * w0) + 2 * slope * rest, F.lit(0.0)))
            done += area
            pieces.append((done, F.lit(t0) + F.when(rest > 0, 2 * rest / (F.lit(w0) + root)).otherwise(0.0)))
    if not pieces:
        return F.lit(0.0)
    time = pieces[-1][1]
    for upto, due in reversed(pieces[:-1]):
        time = F.when(share * F.lit(total) <= F.lit(upto), due).otherwise(time)
    return F.least(time, F.lit(1.0))


def source_targets(sizes: DataFrame, curriculum: Sequence[Schedule], total_share: float,
                   max_repeats: float) -> DataFrame:
    """Adds ``plan`` (index into ``curriculum``) and ``target`` to one row per source.

    ``sizes`` has ``source`` and ``source_size``.  Sources in code-point order,
    null last, take the schedules in turn.  A target stops at ``max_repeats``
    times its source's size; what is cut off goes to the others by weight
    until none is above.  Sorted by how soon they hit that stop, the stopped
    sources form a prefix, so prefix sums give the result at once.  The
    windows hold one row per source, never documents.
    """
    weights = F.array(*[F.lit(float(_integral(s))) for s in curriculum])
    ranked = sizes.withColumn(
        "plan", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        % len(curriculum)).withColumn("weight", weights[F.col("plan")])
    everything = Window.partitionBy()
    by_stop = Window.orderBy("stop", F.col("source").asc_nulls_last())
    stopped = (ranked.withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
               .withColumn("stop", F.when(F.col("weight") > 0, F.col("most") / F.col("weight"))
                           .otherwise(F.lit(float("inf"))))
               .withColumn("cut", F.coalesce(F.sum("most").over(
                   by_stop.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
               .withColumn("open", F.sum("weight").over(
                   by_stop.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
               .withColumn("words", F.sum("source_size").over(everything) * F.lit(float(total_share))))
    level = F.when(F.col("open") > 0, (F.col("words") - F.col("cut")) / F.col("open"))
    free = stopped.withColumn("level", level).withColumn(
        "shared", F.max(F.when(F.col("stop") > F.col("level"), F.col("level"))).over(everything))
    return free.select("source", "source_size", "plan", F.when(
        F.col("weight") > 0, F.least(F.col("most"), F.coalesce(F.col("shared"), F.lit(float("inf")))
                                     * F.col("weight"))).otherwise(0.0).alias("target"))


def schedule_documents(docs: DataFrame, key: str = "doc_id", text: str = "text",
                       source: str = "source", curriculum: Sequence[Schedule] = CURRICULUM,
                       total_share: float = 1.5, max_repeats: int = 2, seed: int = 17,
                       columns: Sequence[str] | None = None) -> DataFrame:
    """Every row of ``docs`` with its part in the mix, in a struct column ``_mix``.

    ``_mix`` holds ``size`` (words), ``source_size``, ``target`` (words wanted
    from the source), ``copies`` (how often the mix takes the row, 0 to
    ``max_repeats``) and ``due`` (training times of the copies, between 0 and
    1).  A copy is taken when its middle lies before the target, so a source
    misses its target by half a document at most.  The result depends on the
    rows only, not on how they are dealt out.  A null text has size 0; null
    sources form one source; rows equal in key and text are interchangeable.
    Only ``columns`` (all by default) are returned and travel with the rows, so a
    plan without the texts is cheap.
    """
    columns = docs.columns if columns is None else columns
    order = F.xxhash64(F.lit(seed), key, text)
    # In a struct, null sources are equal, so that windows and join deal the rows out by one key, once.
    sized = (docs.select(F.struct(*columns).alias("_row"), F.struct(F.col(source).alias("source")).alias("_source"),
                         word_count(F.col(text)).alias("_size"), order.alias("_order"))
             .withColumn("_range", F.shiftright("_order", 64 - RANGES_LOG2)))
    ranges = saved(sized.groupBy("_source", "_range").agg(F.sum("_size").alias("words")), "mix-ranges")
    sizes = ranges.groupBy(F.col("_source.source").alias("source")).agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, curriculum, total_share, max_repeats)
    earlier = (Window.partitionBy("_source").orderBy("_range")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (ranges.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
               .join(targets, F.col("_source.source").eqNullSafe(F.col("source")))
               .select("_source", "_range", "before", "source_size", "plan", "target"))
    queue = (Window.partitionBy("_source", "_range").orderBy("_order", "_size")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = sized.withColumn("_upto", F.sum("_size").over(queue)).join(offsets, ["_source", "_range"])
    middle = F.col("before") + F.col("_upto") - F.col("_size") / 2
    copies = F.when(F.col("source_size") > 0, F.least(F.lit(max_repeats), F.greatest(F.lit(0), F.ceil(
        (F.col("target") - F.col("_middle")) / F.col("source_size"))))).otherwise(0).cast("int")
    with_copies = placed.withColumn("_middle", middle).withColumn("_copies", copies)

    def due(i: Column) -> Column:
        share = F.least((F.col("_middle") + i * F.col("source_size")) / F.col("target"), F.lit(1.0))
        time = _due(curriculum[0], share)
        for plan in range(1, len(curriculum)):
            time = F.when(F.col("plan") == plan, _due(curriculum[plan], share)).otherwise(time)
        return time

    times = F.when(F.col("_copies") > 0, F.transform(F.sequence(F.lit(0), F.col("_copies") - 1), due)
                   ).otherwise(F.array().cast("array<double>"))
    return with_copies.select(*[F.col("_row")[c].alias(c) for c in columns if c != "_mix"], F.struct(
        F.col("_size").alias("size"), "source_size", "target", F.col("_copies").alias("copies"),
        times.alias("due")).alias("_mix"))


def mix_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                  copy: str | None = None, plan: str | None = None, **options) -> DataFrame:
    """The mix itself: rows of ``docs`` in training order, repeated as the targets ask.

    The columns are those of ``docs``, and the number of the row's copy, from 0,
    when ``copy`` names a column for it.  ``plan`` names one for the row's part
    in the mix, with the fields of ``_mix`` in :func:`schedule_documents`.  Rows are
    sorted by due time across partitions, each partition holding one stretch of training.
    """
    planned = schedule_documents(docs, key, text, source, **options)
    row = F.struct(*[F.col(c) for c in docs.columns if c not in ("_mix", copy, plan)]).alias("_row")
    part = [F.col("_mix").alias("_plan")] if plan else []
    return (planned.select(row, *part, F.posexplode("_mix.due").alias("_copy", "_due"))
            .orderBy("_due", F.xxhash64(F.col("_row")[key], F.col("_row")[text]))
            .select("_row.*", *([F.col("_copy").alias(copy)] if copy else []),
                    *([F.col("_plan").alias(plan)] if plan else [])))
