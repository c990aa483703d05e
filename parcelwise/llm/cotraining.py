"""A quality classifier trained on two views of documents that teach each other.

One classifier sees only the text, the other only what is known about the page
(its source, language and length).  Both start from the labelled documents.
In every round each labels the unlabelled documents it is surest about, and
these join the training set of the other.  At the end both are calibrated on
labelled documents that neither was trained on, and their evidence is added up
for every document.

Training uses a bounded sample; scoring covers all documents and whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.llm.host_rules import COUNTS, count_texts
from parcelwise.llm.words import Texts, mix, text_slices

# Most labelled documents trained on, and most unlabelled ones that get pseudo-labels.
MAX_LABELLED = 6000
MAX_UNLABELLED = 6000
ROUNDS = 4
# Share of the unlabelled documents that each view labels in a round.
TAUGHT = 0.05
# A fifth of the labelled sample is kept for calibration.
CALIBRATION = 5
WORD_SLOTS = 256
PAGE_SLOTS = 128
RIDGE = 1.0
# Documents below this chance of good quality are rejected.
MIN_SCORE = 0.25
METADATA = ("source", "lang", "n_chars")
# Rows scored at a time.
ROWS = 512

_CLASSES = [np.isin(np.arange(256), list(chars)) for chars in (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"!?", b"#*$%&", b"|<>{}", b"\n")]


def text_features(texts: Texts) -> np.ndarray:
    """Shares of character classes and repetitions, and hashed word frequencies."""
    counts = dict(zip(COUNTS, count_texts(texts).T.astype(float)))
    size = np.maximum(np.diff(texts.bounds), 1)
    words = np.maximum(counts["n_words"], 1)
    lines = texts.per_text(texts.data == 0x0A) + 1
    shares = [np.sqrt(texts.per_text(c[texts.data]) / size) for c in _CLASSES]
    shares += [counts["n_repeat_words"] / words, counts["n_dup_lines"] / lines,
               np.log1p(counts["word_chars"] / words), np.log1p(words / lines)]
    slots = texts.text_of_word * WORD_SLOTS + (texts.word_hashes() % np.uint64(WORD_SLOTS)).astype(np.int64)
    bag = np.bincount(slots, minlength=texts.count * WORD_SLOTS).reshape(texts.count, WORD_SLOTS)
    return np.column_stack([*shares, np.sqrt(bag / words[:, None])]).astype(np.float32)


def page_features(columns: Sequence[pa.Array]) -> np.ndarray:
    """Hashed values of every metadata column; numbers count by their power of two."""
    out = np.zeros((len(columns[0]) if columns else 0, PAGE_SLOTS), np.float32)
    for i, column in enumerate(columns):
        if pa.types.is_integer(column.type) or pa.types.is_floating(column.type):
            numbers = column.to_pandas().to_numpy(dtype=float, na_value=np.nan)
            with np.errstate(invalid="ignore", divide="ignore"):
                numbers = np.floor(np.log2(np.abs(numbers)))
            column = pa.array(np.nan_to_num(numbers, nan=-99, posinf=-98, neginf=-97).astype(int))
        hashes = pd.util.hash_array(column.cast(pa.string()).to_pandas().fillna("").to_numpy(dtype=object))
        slots = mix(hashes + np.uint64(i)) % np.uint64(PAGE_SLOTS)
        out[np.arange(len(out)), slots.astype(np.int64)] = 1
    return out


@dataclass
class View:
    """A logistic model over standardised features, with its calibration."""
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    @staticmethod
    def fit(x: np.ndarray, y: np.ndarray) -> View:
        mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        return View(mean, scale, _logistic((x - mean) / scale, y, RIDGE))

    def margin(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.mean) / self.scale) @ self.weights[1:] + self.weights[0]

    def calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        self.offset, self.slope = _logistic(self.margin(x)[:, None], y, 0.1)
        self.slope = max(self.slope, 0.0)

    def evidence(self, x: np.ndarray) -> np.ndarray:
        """Calibrated log-odds."""
        return self.offset + self.slope * self.margin(x)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, by Newton steps."""
    x = np.column_stack([np.ones(len(x)), x]).astype(float)
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[0] = 1e-3
    for _ in range(12):
        p = chance(x @ weights)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty),
                               x.T @ (y - p) - penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def chance(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


@dataclass
class Model:
    """Both views and the log-odds of a document before anything is known about it."""
    prior: float
    text: View | None = None
    page: View | None = None

    def scores(self, text: np.ndarray, page: np.ndarray) -> list[np.ndarray]:
        """Chance of good quality by text, by page and by both."""
        if self.text is None or self.page is None:
            return [np.full(len(text), chance(np.array(self.prior)))] * 3
        by_text, by_page = self.text.evidence(text), self.page.evidence(page)
        return [chance(by_text), chance(by_page), chance(by_text + by_page - self.prior)]


def co_train(views: tuple[np.ndarray, np.ndarray], labels: np.ndarray,
             pools: tuple[np.ndarray, np.ndarray], rounds: int = ROUNDS) -> Model:
    """Trains both views; ``labels`` are 0 or 1 for the rows of ``views``."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = Model(float(np.log(share / (1 - share))))
    held = np.arange(len(labels)) % CALIBRATION == 0
    if len({*labels[held]}) < 2 or len({*labels[~held]}) < 2:
        return model
    taught = [(v[~held], labels[~held]) for v in views]
    free = np.ones(len(pools[0]), dtype=bool)
    for _ in range(rounds):
        fitted = [View.fit(*t) for t in taught]
        many = int(TAUGHT * len(free))
        for teacher, pupil in ((0, 1), (1, 0)):
            at = np.flatnonzero(free)
            margin = fitted[teacher].margin(pools[teacher][at])
            order = np.argsort(margin)
            bad = order[:round(many * (1 - share))]
            good = order[len(order) - min(round(many * share), len(order) - len(bad)):]
            sure = np.concatenate([bad[margin[bad] < -1], good[margin[good] > 1]])
            x, y = taught[pupil]
            taught[pupil] = (np.concatenate([x, pools[pupil][at[sure]]]),
                             np.concatenate([y, (margin[sure] > 0).astype(y.dtype)]))
            free[at[sure]] = False
    model.text, model.page = (View.fit(*t) for t in taught)
    model.text.calibrate(views[0][held], labels[held])
    model.page.calibrate(views[1][held], labels[held])
    return model


def _views(part: pa.RecordBatch, text: str, metadata: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    def column(name: str) -> pa.Array:
        return part.column(part.schema.get_field_index(name))

    found = [text_features(t) for t in text_slices(column(text))]
    width = len(_CLASSES) + 4 + WORD_SLOTS
    return (np.concatenate(found) if found else np.zeros((0, width), np.float32),
            page_features([column(m) for m in metadata]) if metadata else np.zeros((len(part), PAGE_SLOTS)))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
          text: str = "text", metadata: Sequence[str] = METADATA,
          max_labelled: int = MAX_LABELLED, max_unlabelled: int = MAX_UNLABELLED) -> Model:
    """A model from at most ``max_labelled`` labelled and ``max_unlabelled`` other documents.

    Both samples are those with the smallest key hashes, so a rerun trains on
    the same rows.  Labels other than 0 and 1 are ignored.  If one of the two
    labels is missing, the model only knows the share of good documents.
    """
    order = F.xxhash64(F.lit(23), key)
    some = (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
            .select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
            .orderBy(F.xxhash64(F.lit(23), "_key"), "_label").limit(max_labelled))
    others = (docs.where(F.col(key).isNotNull()).select(key).orderBy(order).limit(max_labelled + max_unlabelled)
              .select(F.col(key).alias("_key")).distinct()
              .join(labels.select(F.col(key).alias("_key")), "_key", "left_anti")
              .select("_key", F.lit(-1).alias("_label"))
              .orderBy(F.xxhash64(F.lit(23), "_key")).limit(max_unlabelled))
    # Both samples have a fixed size, so they can be sent to every task.
    chosen = docs.select(key, text, *metadata).join(
        F.broadcast(some.unionByName(others)), F.col(key) == F.col("_key"))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            by_text, by_page = _views(part, text, metadata)
            yield pa.RecordBatch.from_arrays([
                part.column(part.schema.get_field_index("_label")),
                part.column(part.schema.get_field_index("_order")),
                pa.array([row.tobytes() for row in by_text.astype(np.float32)], pa.binary()),
                pa.array([row.tobytes() for row in by_page.astype(np.float32)], pa.binary())],
                names=["label", "order", "text", "page"])

    rows = (chosen.withColumn("_order", order)
            .mapInArrow(batches, "label int, order long, text binary, page binary")
            # Keys that repeat must not bring more rows to the driver.
            .orderBy("order", "label", "text", "page").limit(max_labelled + max_unlabelled).toArrow()
            .sort_by([("order", "ascending"), ("label", "ascending"), ("text", "ascending"), ("page", "ascending")]))

    def matrix(which: pa.Table, name: str) -> np.ndarray:
        joined = b"".join(which.column(name).to_pylist())
        width = {"text": len(_CLASSES) + 4 + WORD_SLOTS, "page": PAGE_SLOTS}[name]
        return np.frombuffer(joined, np.float32).reshape(-1, width)

    known, pool = (rows.filter(f(rows["label"], 0)) for f in (pc.greater_equal, pc.less))
    return co_train((matrix(known, "text"), matrix(known, "page")), known["label"].to_numpy(),
                    (matrix(pool, "text"), matrix(pool, "page")))


def score_documents(docs: DataFrame, model: Model, text: str = "text", metadata: Sequence[str] = METADATA) -> DataFrame:
    """``docs`` with a struct ``_quality`` for every row.

    ``_quality`` holds ``by_text``, ``by_page`` and ``score``, the chances of
    good quality by each view and by both.  A null text counts as empty, and a
    null metadata value as a value of its own.
    """
    fields = ("by_text", "by_page", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<by_text: double, by_page: double, score: double>")
    def score(parts: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in parts:
            rows = pa.RecordBatch.from_arrays(list(columns), names=[text, *metadata])
            scores = [shared.value.scores(*_views(rows.slice(at, ROWS), text, metadata))
                      for at in range(0, len(rows), ROWS)] or [[np.empty(0)] * 3]
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(s).astype(float)) for s in zip(*scores)], fields)

    # Spark evaluates a deterministic function anew for a filter on its result.
    return docs.withColumn("_quality", score.asNondeterministic()(text, *metadata))
