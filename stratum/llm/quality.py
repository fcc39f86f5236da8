"""Document quality from supervised subword embeddings.

Words and character trigrams are hashed to buckets, each bucket has a learnt
vector, a document is the mean of its vectors, and a softmax layer separates
good from poor documents.  Vectors and layer are trained together by stochastic
gradient descent in numpy.  The output is linear in the mean vector, so for
scoring each bucket's vector folds into one number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stratum.llm.grouping import in_small_batches
from stratum.llm.hashing import BLOCK, prefix_hash, span_hash, text_bytes, word_hashes
from stratum.llm.labelled import FOLDS, HELD_OUT_FOLD, fold, labelled_sample
from stratum.session import read_source

BUCKETS = 1 << 15
DIMENSIONS = 8
EPOCHS = 8
RATE = 0.5
THRESHOLD = 0.5
MAX_PER_CLASS = 2000


def _features(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row, buckets) of the hashed words and character trigrams; a long text comes in pieces."""
    data, offsets = text_bytes(column)
    words, starts = word_hashes(column)
    for row in range(len(offsets) - 1):
        for at in range(starts[row], starts[row + 1], BLOCK):
            yield row, _bucket(words[at:min(at + BLOCK, starts[row + 1])])
        for at in range(offsets[row], offsets[row + 1] - 2, BLOCK):
            part = data[at:min(at + BLOCK + 2, offsets[row + 1])]
            place = np.arange(len(part) - 2)
            yield row, _bucket(span_hash(prefix_hash(part), place, place + 3))


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)


@dataclass
class QualityModel:
    """One weight per bucket, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is of good quality."""
        total, count = np.zeros(len(column)), np.zeros(len(column))
        for row, buckets in _features(column):
            total[row] += self.weights[buckets].sum()
            count[row] += len(buckets)
        z = np.clip(total / np.maximum(count, 1) + self.bias, -50, 50)
        return 1 / (1 + np.exp(-z))


def train(bags: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, seed: int = 7) -> QualityModel:
    """Train on bags of (distinct buckets, shares of the text) with their 0/1 labels."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    layer, bias = np.zeros((DIMENSIONS, 2)), np.zeros(2)
    balance = len(good) / (2 * np.maximum(np.bincount(good, minlength=2), 1))
    steps, total = 0, max(EPOCHS * len(bags), 1)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(bags)):
            buckets, share = bags[i]
            rate = RATE * (1 - steps / total)
            steps += 1
            mean = share @ vectors[buckets]
            out = mean @ layer + bias
            error = np.exp(out - out.max())
            error /= error.sum()
            error[good[i]] -= 1
            error *= balance[good[i]]
            # a bucket's share is tiny; without the factor its vector would hardly move
            vectors[buckets] -= rate * len(buckets) ** 0.5 * share[:, None] * (layer @ error)
            layer -= rate * np.outer(mean, error)
            bias -= rate * 0.1 * error
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as distinct buckets with their counts."""
    for batch in batches:
        counts = {}
        for row, buckets in _features(batch.column("text")):
            counts[row] = counts.get(row, 0) + np.bincount(buckets, minlength=BUCKETS)
            if row > 0 and row - 1 in counts and not isinstance(counts[row - 1], tuple):
                counts[row - 1] = _packed(counts[row - 1])
        rows = [x if isinstance(x, tuple) else _packed(x) for x in counts.values()]
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id").take(pa.array(list(counts), pa.int64())),
            "label": batch.column("label").take(pa.array(list(counts), pa.int64())),
            "buckets": pa.array([x[0] for x in rows], pa.binary()),
            "counts": pa.array([x[1] for x in rows], pa.binary())})


def _packed(counts: np.ndarray) -> tuple[bytes, bytes]:
    buckets = np.flatnonzero(counts)
    return buckets.astype(np.int32).tobytes(), counts[buckets].astype(np.float32).tobytes()


def fit_quality(docs: DataFrame, labels: DataFrame,
                max_per_class: int = MAX_PER_CLASS) -> QualityModel:
    """Learn from at most ``max_per_class`` labelled texts of each class.

    A text reaches the driver as at most ``BUCKETS`` counters, whatever its
    length.  Without labelled texts every score is 0.5.
    """
    bags = (labelled_sample(in_small_batches(docs), labels, "quality", max_per_class)
            .select("doc_id", "text", "label")
            .mapInArrow(_bags, "doc_id long, label int, buckets binary, counts binary")
            .toPandas().sort_values("doc_id", kind="stable"))
    features = []
    for buckets, counts in zip(bags["buckets"], bags["counts"]):
        counts = np.frombuffer(counts, np.float32).astype(float)
        features.append((np.frombuffer(buckets, np.int32), counts / counts.sum()))
    return train(features, bags["label"].to_numpy(np.int64))


def quality_score(model: QualityModel, text: Column) -> Column:
    """A column of quality probabilities for whole texts; null and empty texts get one too."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.score(column))

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: (doc_id, held_out, score, predicted).

    One row per input row, repeated ones included.  A null text counts as
    empty; columns other than doc_id and text are ignored.
    """
    model = fit_quality(docs, labels)
    scored = docs.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD).alias("held_out"),
                         quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the quality flags of ``labels``."""
    return score_documents(read_source(spark, folder, "documents"),
                           read_source(spark, folder, "labels"))
