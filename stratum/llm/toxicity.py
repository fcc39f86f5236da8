"""Toxicity scores from two class-conditional Kneser-Ney language models.

One model is learnt from texts labelled toxic, one from ordinary texts.  Both
predict the next character of a word from the four before it, discount their
own counts and back off to counts that both classes share: those of the same
context, then continuation counts of ever shorter ones.  So a rare expression
weighs no more than the stems it is built from.  Toxic texts are mostly
ordinary words with some toxic ones, so the toxic likelihood of a word mixes
both models.  The log-likelihood ratio per word, over the whole text, becomes
a probability through a logistic curve fitted on labelled texts that took no
part in the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stratum.llm.grouping import freeing, in_small_batches
from stratum.llm.hashing import PUNCTUATION, text_blocks, text_bytes
from stratum.llm.labelled import FOLDS, HELD_OUT_FOLD, fold, labelled_sample
from stratum.session import read_source

ORDER = 5
DISCOUNT = 0.75
TOXIC_RATE = 0.01
THRESHOLD = 0.7
MAX_PER_CLASS = 6000
EDGE = 32  # stands for the start and the end of a word
FOLDED = np.arange(256, dtype=np.int64)
FOLDED[65:91] += 32


def _at(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of the wanted keys, 0 where unknown, and whether each is known; ``keys`` are sorted."""
    if not len(keys):
        return np.zeros(len(wanted)), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    known = keys[place] == wanted
    return np.where(known, values[place], 0.0), known


@dataclass
class ToxicityModel:
    """Log-likelihood ratios of known n-grams, those of backing off from each context, and the
    logistic curve.  N-grams and contexts are sorted."""

    grams: np.ndarray
    ratios: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def log_ratios(self, grams: np.ndarray) -> np.ndarray:
        """log P(last character | context, toxic) - log P(last character | context, ordinary).

        An unknown n-gram has the shared probability of its shorter forms in
        both classes, which cancels out; what each class keeps for such
        n-grams after the context remains.  Where one class does not know the
        context either, nothing can be compared and the ratio is 0: otherwise
        every new name would speak for the class with fewer texts.
        """
        ratio, known = _at(self.grams, self.ratios, grams)
        return np.where(known, ratio, _at(self.contexts, self.backoffs, grams >> 8)[0])

    def evidence(self, column: pa.Array) -> np.ndarray:
        """Per text: a constant, the mean, root-normalised and total log ratio, log word count."""
        data, offsets = text_bytes(column)
        total, words = np.zeros(len(column)), np.zeros(len(column))
        for first, last, part, ends in text_blocks(data, offsets):
            grams, doc, word = _character_grams(part, ends)
            if not len(grams):
                continue
            ratio = self.log_ratios(grams)
            begin = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            ratio = np.minimum(np.add.reduceat(ratio, begin), 30.0)
            mixed = np.log1p(TOXIC_RATE * np.expm1(ratio))
            total[first:last] += np.bincount(doc[begin], mixed, last - first)
            words[first:last] += np.bincount(doc[begin], minlength=last - first)
        count = np.maximum(words, 1)
        return np.stack([np.ones(len(total)), total / count, total / np.sqrt(count), total,
                         np.log(count)], axis=1)

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        z = (self.evidence(column) - self.centre) / self.scale @ self.weights
        return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def _character_grams(part: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each character of each word and the end of the word: the character with up to four
    before it, the text's row and the word's start.

    The bytes of an n-gram are packed into one integer, the last one lowest.
    """
    separator, place = PUNCTUATION[part], np.arange(len(part))
    after = np.ones(len(part), bool)
    after[1:] = separator[:-1]
    after[offsets[:-1][offsets[:-1] < len(part)]] = True  # texts do not run into each other
    begin = np.maximum.accumulate(np.where(after & ~separator, place, 0))
    used = ~separator | ~after
    letters = np.where(separator, EDGE, FOLDED[part])
    place, begin = place[used], begin[used]
    grams = letters[place]
    for back in range(1, ORDER):
        at = place - back
        grams |= np.where(at >= begin, letters[at], np.where(at == begin - 1, EDGE, 0)) << 8 * back
    return grams, np.searchsorted(offsets, place, "right") - 1, begin


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch.column("label").to_numpy(zero_copy_only=False) == 1
        data, offsets = text_bytes(batch.column("text"))
        for first, _, part, ends in text_blocks(data, offsets):
            grams, doc, _ = _character_grams(part, ends)
            keys, group = np.unique(grams, return_inverse=True)
            bad = toxic[first + doc]
            yield pa.RecordBatch.from_pydict({
                "gram": keys,
                "toxic": np.bincount(group, bad, len(keys)).astype(np.int64),
                "ordinary": np.bincount(group, ~bad, len(keys)).astype(np.int64)})


def _discounted(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Discounted share of each n-gram after its context, and the share left for backing off."""
    _, group = np.unique(grams >> 8, return_inverse=True)
    total = np.bincount(group, counts)[group] if len(grams) else counts
    kinds = np.bincount(group, counts > 0)[group] if len(grams) else counts
    seen = np.maximum(total, 1)
    return np.maximum(counts - DISCOUNT, 0) / seen, np.where(total > 0, DISCOUNT * kinds / seen, 1.0)


def shorter_probabilities(grams: np.ndarray) -> np.ndarray:
    """Kneser-Ney probability of each n-gram's last character after the context without its first.

    Each length counts in how many different longer n-grams a shorter one
    stands; the shortest context backs off to all bytes alike.
    """
    probability = np.full(len(grams), 1 / 256)
    for length in range(1, ORDER):
        longer = np.flatnonzero(grams >> 8 * length)
        tail = (1 << 8 * length) - 1
        shorter, counts = np.unique(np.unique(grams[longer] & (tail << 8 | 255)) & tail, return_counts=True)
        kept, left = _discounted(shorter, counts.astype(float))
        at = np.searchsorted(shorter, grams[longer] & tail)
        probability[longer] = kept[at] + left[at] * probability[longer]
    return probability


def count_model(grams: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> ToxicityModel:
    """The two language models from each n-gram's counts, with a flat logistic curve."""
    order = np.argsort(grams)
    grams, toxic, ordinary = grams[order], toxic[order].astype(float), ordinary[order].astype(float)
    kept, left = _discounted(grams, toxic + ordinary)
    shared = kept + left * shorter_probabilities(grams)
    kept_toxic, left_toxic = _discounted(grams, toxic)
    kept_ordinary, left_ordinary = _discounted(grams, ordinary)
    ratios = np.log(kept_toxic + left_toxic * shared) - np.log(kept_ordinary + left_ordinary * shared)
    contexts, first = np.unique(grams >> 8, return_index=True)
    left_toxic, left_ordinary = left_toxic[first], left_ordinary[first]
    both = (left_toxic < 1) & (left_ordinary < 1)
    backoffs = np.where(both, np.log(left_toxic) - np.log(left_ordinary), 0.0)
    return ToxicityModel(grams, ratios, contexts, backoffs, np.zeros(5), np.ones(5), np.zeros(5))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ridge-penalised logistic regression by Newton steps: centre, scale and weights."""
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    centre[0], scale[0] = 0, 1
    x, weights = (x - centre) / scale, np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -50, 50)))
        slope = x.T @ (y - p) - 1e-2 * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return centre, scale, weights


def fit_toxicity(docs: DataFrame, labels: DataFrame,
                 max_per_class: int = MAX_PER_CLASS) -> ToxicityModel:
    """Learn from at most ``max_per_class`` labelled texts of each class.

    Two thirds of them give the counts, gathered on the executors; the driver
    gets each different n-gram of this bounded sample once.  The last third
    fits the logistic curve.  Without labelled texts every score is 0.5.
    """
    sample = labelled_sample(in_small_batches(docs), labels, "toxic", max_per_class)
    calibration = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(3)) == 0
    grams = (sample.where(~calibration).select("text", "label")
             .mapInArrow(freeing(_count_grams), "gram long, toxic long, ordinary long")
             .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).toPandas())
    model = count_model(*(grams[name].to_numpy(np.int64) for name in ("gram", "toxic", "ordinary")))

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"label": batch.column("label"),
                                              "x": list(model.evidence(batch.column("text")))})

    held = (sample.where(calibration).select("text", "label")
            .mapInArrow(evidence, "label int, x array<double>").toPandas())
    if len(held):
        model.centre, model.scale, model.weights = _logistic(
            np.array(held["x"].tolist()), held["label"].to_numpy(float))
    return model


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """A column of toxicity probabilities for whole texts; null and empty texts get one too."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.score(column))

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: (doc_id, held_out, score, predicted).

    One row per input row, repeated ones included.  A null text counts as
    empty; columns other than doc_id and text are ignored.
    """
    model = fit_toxicity(docs, labels)
    scored = docs.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD).alias("held_out"),
                         toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the toxic flags of ``labels``."""
    return score_documents(read_source(spark, folder, "documents"),
                           read_source(spark, folder, "labels"))
