"""Near copies by a chosen-path similarity join over word shingles.

Two texts are linked when the Jaccard similarity of their five-word shingles
is at least 0.8.  Comparing all texts is out of the question, so texts are
split recursively: a bucket picks one or two token slots by chance and splits
its texts by the token they have there.  Similar texts share most tokens and
tend to stay together; others part quickly.  Small buckets are compared by
brute force, and the whole is repeated so that a similar pair meets in at
least one run with high probability.

Tokens are minimum hashes of the shingle set, so the chance that two texts
share a slot is their similarity.  Pairs that look similar by their slots form
candidate groups, and inside these groups the shingle sets themselves are
compared.  Exact copies are one text throughout, and a group too large for one
task is compared block by block; no list of all pairs is ever made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.llm.mixing import WORD
from parcelwise.llm.words import Texts, mix, text_slices
from parcelwise.operators.graph import connected_components
from parcelwise.session import saved

SHINGLE = 5
SIMILARITY = 0.8
SLOTS = 128
RUNS = 12
# Buckets up to this size are compared by brute force.
SMALL = 128
# Splits in a row after which the texts of a bucket are alike anyway.
MAX_DEPTH = 6
# Chance that a bucket splits by a second slot: 1 / similarity slots on average.
SECOND_SLOT = 1 / SIMILARITY - 1
# Slots of similar texts agree by chance; pairs this far below the limit are still checked.
SLACK = 0.16
# Shingles that one task compares at a time.
BLOCK_SHINGLES = 400_000

_FACTORS = np.random.default_rng(99).integers(0, 2**31, SLOTS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = np.random.default_rng(98).integers(0, 2**32, SLOTS, dtype=np.uint32)


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every shingle; a text of fewer words has one, of all its words."""
    first, hashes = texts.windows(SHINGLE)
    text = texts.text_of_word[first]
    short = np.flatnonzero((texts.n_words > 0) & (texts.n_words < SHINGLE))
    if len(short):
        words, begin = texts.word_hashes(), np.searchsorted(texts.text_of_word, short)
        few = [mix(np.array([hash(tuple(words[b:b + n].tolist())) & (2**64 - 1)], np.uint64))[0]
               for b, n in zip(begin, texts.n_words[short])]
        text, hashes = np.concatenate([text, short]), np.concatenate([hashes, np.array(few, np.uint64)])
        order = np.argsort(text, kind="stable")
        text, hashes = text[order], hashes[order]
    return text, hashes


def _slots(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Number of shingles and minimum hash per slot for each text."""
    text, hashes = shingles(texts)
    counts = np.bincount(text, minlength=texts.count)
    out = np.zeros((texts.count, SLOTS), np.uint32)
    if len(text):
        low = (hashes >> np.uint64(32)).astype(np.uint32)
        full = np.flatnonzero(counts)
        begins = np.searchsorted(text, full)
        for i in range(SLOTS):
            # The high half of each product is well mixed; the order only needs that half.
            value = low * _FACTORS[i] + _OFFSETS[i]
            value ^= value >> np.uint32(15)
            value *= np.uint32(0x2C1B3C6D)
            out[full, i] = np.minimum.reduceat(value, begins)
    return counts, out


def _with_slots(docs: DataFrame) -> DataFrame:
    """``key``, ``h1``, ``h2``, number of shingles ``n`` and ``slots`` of every text with a word."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            at = 0
            for texts in text_slices(part.column("text")):
                counts, slots = _slots(texts)
                few = part.slice(at, texts.count)
                at += texts.count
                yield pa.RecordBatch.from_arrays(
                    [few.column("key"), few.column("h1"), few.column("h2"), pa.array(counts, pa.int64()),
                     pa.array([row.tobytes() for row in slots], pa.binary())],
                    names=["key", "h1", "h2", "n", "slots"]).filter(pa.array(counts > 0))

    return docs.select("key", "h1", "h2", "text").mapInArrow(
        batches, f"key {dict(docs.dtypes)['key']}, h1 long, h2 long, n long, slots binary")


def _split(texts: DataFrame) -> DataFrame:
    """Texts of the buckets ``nodes``, dealt to child buckets by the token in one or two slots.

    ``texts`` has one row per text with all its buckets, so that its slots are read once.
    """
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            if not len(part):
                continue
            lists = part.column("nodes")
            text = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
            node = lists.flatten().to_numpy().view(np.uint64)
            slots = np.frombuffer(b"".join(part.column("slots").to_pylist()), np.uint32).reshape(-1, SLOTS)
            drawn = mix(node)
            one = (drawn % np.uint64(SLOTS)).astype(np.int64)
            two = (one + 1 + (mix(drawn) % np.uint64(SLOTS - 1)).astype(np.int64)) % SLOTS
            second = np.flatnonzero((drawn >> np.uint64(32)) < np.uint64(SECOND_SLOT * 2**32))
            rows = np.concatenate([np.arange(len(node)), second])
            slot = np.concatenate([one, two[second]])
            token = slots[text[rows], slot].astype(np.uint64) << np.uint64(8) | slot.astype(np.uint64)
            child = mix(mix(node[rows]) + token)
            yield pa.RecordBatch.from_arrays([pa.array(child.view(np.int64)), part.column("id").take(pa.array(text[rows]))],
                                             names=["node", "id"])

    return texts.select("nodes", "id", "slots").mapInArrow(batches, "node long, id long")


def _buckets(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(node, id)`` of all small buckets, and links ``(src, dst)`` that join the texts of the others.

    A bucket that is still large after all splits holds texts with many
    common tokens.  They are candidates of each other without a comparison,
    so a large group of near copies costs a link for each, not for each pair.
    """
    nodes = texts.select("id", "slots", F.array(*[F.xxhash64(F.lit(run)) for run in range(RUNS)]).alias("nodes"))
    final = None
    for depth in range(1, MAX_DEPTH + 1):
        children = saved(_split(nodes), "buckets")
        # Read back from a table, so that Spark can split a large bucket in the join below.
        sizes = saved(children.groupBy("node").agg(
            F.count(F.lit(1)).alias("size"), F.min("id").alias("low")).where("size > 1"), "bucket-sizes")
        kept = saved(children.join(sizes, "node"), "buckets")
        small = kept.where(F.col("size") <= SMALL).select("node", "id")
        final = small if final is None else final.unionByName(small)
        large = kept.where(F.col("size") > SMALL)
        if depth == MAX_DEPTH or large.isEmpty():
            break
        # A text of a large group of near copies is in large buckets of all runs.
        nodes = large.groupBy("id").agg(F.collect_list("node").alias("nodes")).join(texts.select("id", "slots"), "id")
    return final, large.where("id != low").select(F.col("id").alias("src"), F.col("low").alias("dst")).distinct()


def _tiles(df: DataFrame, blocks: Column) -> DataFrame:
    """Deals each group's rows to ``tile``s so that every pair of its rows meets in one tile.

    Rows fall into ``blocks`` blocks by hash, and a tile holds one or two
    blocks.  ``side`` is the row's block; pairs within one block are compared
    only in the tile of that block alone.
    """
    block = F.pmod(F.xxhash64(F.lit(3), "id"), blocks).cast("int")
    tile = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda other: F.struct(
        F.least("side", other).alias("a"), F.greatest("side", other).alias("b")))
    return (df.withColumn("_blocks", blocks.cast("int")).withColumn("side", block)
            .withColumn("tile", F.explode(tile)).drop("_blocks"))


def _linked(alike: np.ndarray, sides: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows are linked, and the smallest row that links lead to from each."""
    if sides.min() != sides.max():
        alike = alike & (sides[:, None] != sides[None, :])
    np.fill_diagonal(alike, True)
    root = np.arange(len(alike))
    while True:
        lower = np.where(alike, root[None, :], len(root)).min(axis=1)
        lower = np.minimum(lower, lower[lower])
        if (lower == root).all():
            return alike, root
        root = lower


def _candidates(texts: DataFrame) -> DataFrame:
    """Links ``(src, dst)`` that join all texts whose slots look similar."""
    buckets, links = _buckets(texts)
    # Similar texts meet in many runs; equal buckets are compared once.
    sets = (buckets.groupBy("node").agg(F.sort_array(F.collect_set("id")).alias("ids"))
            .where(F.size("ids") > 1).select("ids").distinct())
    numbered = saved(sets.withColumn("list", F.monotonically_increasing_id()), "bucket-lists")
    full = (numbered.select("list", F.explode("ids").alias("id")).join(texts.select("id", "slots"), "id")
            .groupBy("list").agg(F.collect_list(F.struct("id", "slots")).alias("rows")))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            src, dst = [], []
            lists = part.column("rows")
            flat, bounds = lists.flatten(), np.concatenate([[0], np.cumsum(lists.value_lengths())])
            ids = flat.field(0).to_numpy()
            slots = np.frombuffer(b"".join(flat.field(1).to_pylist()), np.uint32).reshape(-1, SLOTS)
            for a, b in zip(bounds, bounds[1:]):
                some = slots[a:b]
                same = np.zeros((b - a, b - a), np.int16)
                for i in range(SLOTS):
                    same += some[:, i][:, None] == some[:, i][None, :]
                _, root = _linked(same >= (SIMILARITY - SLACK) * SLOTS, np.zeros(b - a))
                moved = np.flatnonzero(root != np.arange(b - a))
                src.append(ids[a:b][moved])
                dst.append(ids[a:b][root[moved]])
            if src:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (src, dst)], names=["src", "dst"])

    return full.select("rows").mapInArrow(batches, "src long, dst long").unionByName(links).distinct()


def _compare(sets: list[np.ndarray]) -> np.ndarray:
    """Whether the similarity of each pair of shingle sets reaches the limit."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[token] > 1
    owner, token = owner[shared], (np.cumsum(times > 1) - 1)[token[shared]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    width = 4096
    for low in range(0, int(token[-1]) + 1 if len(token) else 0, width):
        a, b = np.searchsorted(token, [low, low + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[a:b], token[a:b] - low] = 1
        common += has @ has.T
    return common >= SIMILARITY * (sizes[:, None] + sizes[None, :] - common) - 1e-3


def _verified(docs: DataFrame, texts: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links between texts of a candidate group, by their shingle sets.

    Returns links that join all similar texts, and for every text its number
    of similar texts, counted with their copies.
    """
    members = texts.select("id", "h1", "h2", "key", "copies", "n").join(
        groups.select(F.col("node").alias("id"), F.col("component").alias("group")), "id")
    totals = members.groupBy("group").agg(F.sum("n").alias("total"))
    members = members.join(totals, "group").select(
        "id", "h1", "h2", F.col("key").alias("first"), "copies", "group",
        F.ceil(F.col("total") / BLOCK_SHINGLES).alias("blocks"))
    # One row stands for all copies of a text.
    read = docs.join(members, ["h1", "h2"]).where(F.col("key").eqNullSafe(F.col("first"))).select(
        "id", "copies", "group", "blocks", "text")

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            at = 0
            for texts in text_slices(part.column("text")):
                text, hashes = shingles(texts)
                bounds = np.searchsorted(text, np.arange(texts.count + 1))
                few = part.slice(at, texts.count)
                at += texts.count
                yield pa.RecordBatch.from_arrays(
                    [few.column(i) for i in range(4)]
                    + [pa.array([np.unique(hashes[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
                    names=["id", "copies", "group", "blocks", "shingles"])

    cut_up = read.mapInArrow(cut, "id long, copies long, group long, blocks long, shingles binary")
    tiles = _tiles(cut_up, F.col("blocks")).groupBy("group", "tile").agg(
        F.collect_list(F.struct("id", "side", "copies", "shingles")).alias("rows"))

    def compare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for i, rows in enumerate(part.column("rows")):
                tile = part.column("tile")[i].as_py()
                rows = {r["id"]: r for r in rows.as_py()}
                if len(rows) < 2:
                    continue
                ids = np.array(sorted(rows))
                sides = np.array([rows[x]["side"] for x in ids])
                if tile["a"] == tile["b"]:
                    sides[:] = 0
                elif sides.min() == sides.max():
                    continue
                copies = np.array([rows[x]["copies"] for x in ids])
                alike, root = _linked(_compare([np.frombuffer(rows[x]["shingles"], np.uint64) for x in ids]), sides)
                links = alike @ copies - copies
                found = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[found]), pa.array(ids[root[found]]), pa.array(links[found])],
                    names=["src", "dst", "links"])

    links = saved(tiles.select("tile", "rows").mapInArrow(compare, "src long, dst long, links long"), "text-links")
    return links.select("src", "dst"), links.groupBy(F.col("src").alias("id")).agg(F.sum("links").alias("links"))


def _hashed(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Rows of ``docs`` as ``_row``, with their key, text and two hashes of the text."""
    return docs.select(F.struct(*docs.columns).alias("_row"), F.col(key).alias("key"), F.col(text).alias("text"),
                       F.xxhash64(F.lit(7), text).alias("h1"), F.xxhash64(F.lit("b"), text).alias("h2"))


def _classes(hashed: DataFrame) -> DataFrame:
    """Every different text with a word: its smallest key, copies, links and ``component``, null without links."""
    slim = hashed.select("key", "h1", "h2", "text")
    texts = saved(_with_slots(slim).groupBy("h1", "h2").agg(
        F.count(F.lit(1)).alias("copies"), F.min("key").alias("key"), F.first("n").alias("n"),
        F.first("slots").alias("slots")).withColumn("id", F.monotonically_increasing_id()), "texts")
    groups = connected_components(_candidates(texts))
    links, counts = _verified(slim, texts, groups)
    classes = connected_components(links)
    return (texts.select("id", "h1", "h2", "copies", "key")
            .join(classes.select(F.col("node").alias("id"), "component"), "id", "left")
            .join(counts, "id", "left"))


def join_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` with its class of near copies, in a struct ``_near``.

    ``_near`` holds ``class_id``, the smallest key in the class, and
    ``n_links``, the number of other rows whose text is similar or equal.  A
    class is everything that links connect.  A text without a word has no
    links and its own key as class.  Repeated rows are copies of each other.
    """
    hashed = _hashed(docs, key, text)
    named = _classes(hashed)
    lowest = named.where("component is not null").groupBy("component").agg(F.min("key").alias("lowest"))
    result = named.join(lowest, "component", "left").select(
        "h1", "h2", F.coalesce("lowest", "key").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return hashed.join(result, ["h1", "h2"], "left").select("_row.*", F.struct(
        F.coalesce("class_id", "key").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")).alias("_near"))


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row left of every class of near copies, one with the smallest key.

    Classes are told apart by their texts, so keys may be null or shared.
    Rows without a word are copies of nothing and all stay.
    """
    hashed = _hashed(docs, key, text)
    # One text stands for its class, and one of its rows stays.
    chosen = (_classes(hashed).groupBy(F.coalesce("component", "id").alias("class"))
              .agg(F.min(F.struct(F.col("key").isNull().alias("keyless"), "key", "id", "h1", "h2")).alias("one"))
              .select("one.h1", "one.h2", F.col("one.key").alias("first")))
    left = (hashed.join(chosen, ["h1", "h2"]).where(F.col("key").eqNullSafe(F.col("first")))
            .dropDuplicates(["h1", "h2"]).select("_row.*"))
    return left.unionByName(docs.where(~F.coalesce(F.col(text).rlike(WORD), F.lit(False))))
