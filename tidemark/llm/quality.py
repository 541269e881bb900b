"""Text quality learned from preferences.

A Bradley-Terry model gives every document a strength such that the chance
that one is preferred to another depends on the difference of their
strengths.  Here a strength is a weighted sum of measures of the text, so a
new document is scored without comparing it with any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.near_duplicates import shingle_sets
from tidemark.llm.words import NOT_SPACE, SpanHashes, blocks, find_words
from tidemark.session import table_path

#: Documents are compared in groups whose strengths lie in steps of this size,
#: so many on either side of 0; the outermost groups are open.
STEP, STEPS = 0.25, 64
#: The score at the threshold; documents with it or more are accepted.
ACCEPTED = 0.7

#: Kinds of characters whose shares of a text are measured.
_KINDS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#$%&*<>@^~=+_", "|\\/{}[]", "!", ".,;:?", "\n\r"]
_KIND = np.zeros(256, np.int64)
for _number, _characters in enumerate(_KINDS, 1):
    _KIND[list(_characters.encode())] = _number


class QualityModel(NamedTuple):
    """Strength = ``(measures - mean) @ weights``; rejected if below ``threshold``."""

    mean: np.ndarray
    weights: np.ndarray
    threshold: float

    def scores(self, measures: np.ndarray) -> np.ndarray:
        """Values from 0 to 1 that reach ``ACCEPTED`` where the strength reaches the threshold."""
        margin = np.clip((measures - self.mean) @ self.weights - self.threshold + 1e-9, -30, 30)
        return 1 / (1 + (1 - ACCEPTED) / ACCEPTED * np.exp(-margin))


def measures(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of character kinds, repetition and word length.

    All are 0 for an empty text and don't grow with the length of a text.
    """
    rows = []
    for block in blocks(texts):
        n_bytes = np.diff(block.offsets)
        text = np.repeat(np.arange(len(block)), n_bytes)
        width = len(_KINDS) + 1
        kinds = np.bincount(text * width + _KIND[block.data], minlength=len(block) * width).reshape(-1, width)[:, 1:]
        words = find_words(block, NOT_SPACE)
        hashes = SpanHashes(block.data).of(words.start, words.end)
        n_words = np.diff(words.bounds)
        owner = np.repeat(np.arange(len(block)), n_words)
        again = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
        repeats = np.bincount(owner[1:][again], minlength=len(block))
        letters = np.bincount(owner, words.end - words.start, minlength=len(block))
        rows.append(np.column_stack([np.sqrt(kinds / np.maximum(n_bytes, 1)[:, None]), repeats / np.maximum(n_words, 1), np.log1p(letters / np.maximum(n_words, 1)), n_words]))
    table = np.concatenate(rows) if rows else np.zeros((0, len(_KINDS) + 3))
    distinct = np.array([len(s) for s in shingle_sets(texts, 3)], float)
    table[:, -1] = np.where(table[:, -1] > 2, 1 - distinct / np.maximum(table[:, -1] - 2, 1), 0)
    return table


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from all ``labels(doc_id, quality)``, 1 for good and 0 for bad.

    Every pair of a good and a bad document is a preference; their measures'
    difference goes into a logistic loss.  The threshold is the quantile of
    the labelled documents' strengths at the share of bad ones.  Without
    documents of both kinds nothing is learned and every text is accepted.
    """
    width = len(_KINDS) + 3

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = measures(batch["text"])
            flat = pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * width, values.ravel())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], flat], ["doc_id", "measures"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    known = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int").alias("label")).where("label in (0, 1)")
    # Measured before the join, which then moves a few numbers instead of texts.
    rows = texts.mapInArrow(measured, "doc_id long, measures array<double>").join(known, "doc_id").select("label", "measures")
    rows = rows.coalesce(max(docs.rdd.getNumPartitions(), 1)).persist()
    try:
        moments = _summed(rows, lambda label, x: np.stack([np.column_stack([np.ones(len(x)), x, x * x])[label == k].sum(0) for k in (0, 1)]), width)
        n_bad, n_good = moments[:, 0]
        if not n_good or not n_bad:
            return QualityModel(np.zeros(width), np.zeros(width), 0.0)
        mean, square = np.split(moments.sum(0)[1:] / (n_good + n_bad), 2)
        spread = np.sqrt(np.maximum(square - mean**2, 0)) + 1e-3
        weights = _preference_weights(rows, mean, spread) / spread

        def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array((_matrix(batch, width) - mean) @ weights)], ["strength"])

        # A good document's measures may lie beyond all that were seen; the middle
        # of the gap at the quantile leaves room on both sides.
        return QualityModel(mean, weights, _middle_after(rows.mapInArrow(strengths, "strength double"), int(n_bad)))
    finally:
        rows.unpersist()


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch["measures"].flatten().to_numpy().reshape(-1, width)


def _summed(rows: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum of ``part(labels, measures)`` over all batches of rows."""
    nothing = part(np.zeros(0, np.int32), np.zeros((0, width)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((part(batch["label"].to_numpy(), _matrix(batch, width)) for batch in batches), nothing)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    totals = rows.mapInArrow(run, "total binary").rdd.map(lambda r: np.frombuffer(r.total).reshape(nothing.shape))
    return totals.treeAggregate(nothing, np.add, np.add)


def _preference_weights(rows: DataFrame, mean: np.ndarray, spread: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Minimise the mean of ``log(1 + exp(-difference @ weights))`` over all
    pairs of a good and a bad document by Newton's method.

    A pair's loss depends on the strengths of its documents.  Those of nearly
    equal strength are summed up where they lie, and the sums are paired.
    """
    width = len(mean)
    weights = np.zeros(width)
    for _ in range(25):

        def groups(label: np.ndarray, x: np.ndarray, weights: np.ndarray = weights) -> np.ndarray:
            x = (x - mean) / spread
            group = np.clip(np.rint(x @ weights / STEP), -STEPS, STEPS).astype(int) + STEPS
            values = np.column_stack([np.ones(len(x)), x, (x[:, :, None] * x[:, None]).reshape(len(x), width * width)])
            sums = np.zeros((2, 2 * STEPS + 1, values.shape[1]))
            order = np.lexsort((group, label))
            label, group = label[order], group[order]
            first = np.flatnonzero(np.diff(label * len(sums[0]) + group, prepend=-1))
            if len(first):
                sums[label[first], group[first]] = np.add.reduceat(values[order], first)
            return sums

        bad, good = (side[side[:, 0] > 0] for side in _summed(rows, groups, width))
        (n_bad, x_bad, square_bad), (n_good, x_good, square_good) = (np.split(side, [1, width + 1], 1) for side in (bad, good))
        difference = x_good @ weights / n_good[:, 0], x_bad @ weights / n_bad[:, 0]
        lost = 1 / (1 + np.exp(np.clip(np.subtract.outer(*difference), -30, 30)))
        doubt = lost * (1 - lost)
        pairs = n_good.sum() * n_bad.sum()
        slope = penalty * weights - ((lost @ n_bad).T @ x_good - (lost.T @ n_good).T @ x_bad)[0] / pairs
        mixed = x_good.T @ doubt @ x_bad
        squares = ((doubt @ n_bad).T @ square_good + (doubt.T @ n_good).T @ square_bad).reshape(width, width)
        step = np.linalg.solve((squares - mixed - mixed.T) / pairs + penalty * np.eye(width), slope)
        weights = weights - step
        if np.abs(step).max() < 0.01:
            break
    return weights


def _middle_after(strengths: DataFrame, rank: int) -> float:
    """The middle between the ``rank`` smallest strengths and all others,
    found by counting ever smaller ranges."""
    low, high = strengths.agg(F.min("strength"), F.max("strength")).first()
    while low < high:
        place = F.floor((F.col("strength") - low) / (high - low) * 1000)
        counted = strengths.where(F.col("strength").between(low, high)).groupBy(place.alias("place"))
        ranges = sorted(counted.agg(F.min("strength"), F.max("strength"), F.count("*")).drop("place").collect())
        for (low, high, n), (following, *_) in zip(ranges, [*ranges[1:], ranges[-1]]):
            if rank == n:
                return (high + following) / 2
            if rank < n:
                break
            rank -= n
    return low


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1 for each whole text.

    A null text counts as empty.  An existing column ``score`` is replaced.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("score", pa.array(model.scores(measures(batch["text"])), pa.float64()))

    docs = docs.drop("score").withColumn("text", F.col("text").cast("string"))
    return docs.mapInArrow(score, docs.withColumn("score", F.lit(0.0)).schema)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every text of ``documents``, learned from ``labels``.

    A fourth of the ids is held out: their labels aren't learned from.
    """
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    labels = spark.read.parquet(table_path(source_dir, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_quality(docs, labels.where(~held_out))
    scored = score_quality(docs.select("doc_id", "text"), model)
    predicted = (F.col("score") >= ACCEPTED).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))
