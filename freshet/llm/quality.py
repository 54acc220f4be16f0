"""Text quality, learned from trusted good texts and unlabelled ones (positive-unlabelled learning).

A text is described by the shares of its characters and by how it repeats words. Each measure is cut into ranges, and
a linear model adds up a weight per range. The weights minimise the non-negative unbiased risk: the loss of calling
good texts bad, plus that of calling unlabelled texts good, less what the good ones among those account for. The
second part is kept from falling below zero, which would mean over-fitting. The share of good texts, the class prior,
is estimated beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.blocks import LOWER, SpanHasher, text_blocks, words
from freshet.llm.samples import about
from freshet.llm.tables import documents, labels

# About how many trusted and how many unlabelled texts the model is fitted on.
TRUSTED_TEXTS = 10_000
UNLABELLED_TEXTS = 20_000
RANGES = 10
STEPS = 1500
LEARNING_RATE = 0.05
DECAY = 1e-5
ACCEPTED = 0.3

MARKS = [c for c in range(0x21, 0x7F) if not chr(c).isalnum()]


def measures(column: pa.Array) -> Iterator[np.ndarray]:
    """For each block, one row of measures per text."""
    for block in text_blocks(column):
        n = block.last - block.first
        sizes = np.diff(block.offsets)
        rows = np.repeat(np.arange(n), sizes)
        seen = np.bincount(rows * 256 + block.data, minlength=n * 256).reshape(n, 256).astype(np.float64)
        size = np.maximum(sizes, 1)
        upper, lower = seen[:, 65:91].sum(1), seen[:, 97:123].sum(1)
        block.data = LOWER[block.data]
        found = words(block)
        hashes = SpanHasher(block.data)(found.starts, found.ends)
        counts = np.bincount(found.rows, minlength=n)
        again = (hashes[1:] == hashes[:-1]) & (found.rows[1:] == found.rows[:-1])
        repeats = np.bincount(found.rows[1:][again], minlength=n)
        ends = np.cumsum(counts)
        distinct = np.array([len(np.unique(hashes[b - c:b])) for b, c in zip(ends, counts)])
        count = np.maximum(counts, 1)
        yield np.column_stack([
            *(seen[:, mark] / count for mark in MARKS),
            seen[:, 48:58].sum(1) / size,
            upper / np.maximum(upper + lower, 1),
            seen[:, 10] / count,
            seen[:, 128:].sum(1) / size,
            repeats / count,
            # Long texts repeat more words, so the number of distinct ones is set against a power of the count.
            distinct / count ** 0.8,
            np.bincount(found.rows, found.ends - found.starts, n) / count,
            np.log1p(counts),
        ]).astype(np.float32)


@dataclass
class QualityModel:
    """For each measure the limits of its ranges, and the weight of each range."""

    limits: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def positions(self, values: np.ndarray) -> np.ndarray:
        """The range of each measure, counted through over all measures."""
        ranges = (values[:, :, None] > self.limits[None]).sum(axis=2)
        return ranges + np.arange(values.shape[1]) * (RANGES + 1)

    def score(self, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.weights[self.positions(values)].sum(axis=1) - self.bias))


def fit_non_negative(trusted: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative risk by Adam over whole samples; without samples all texts score ``prior``."""
    columns = unlabelled.shape[1]
    limits = np.zeros((columns, RANGES), np.float32)
    for i in range(columns if len(unlabelled) else 0):
        # Most texts lack most marks, so zero is a range of its own and the others share the rest.
        some = unlabelled[:, i][unlabelled[:, i] > 0]
        limits[i, 1:] = np.quantile(some, np.linspace(0, 1, RANGES + 1)[1:-1]) if len(some) else 0
    prior = min(max(prior, 0.01), 0.99)
    model = QualityModel(limits, np.zeros(columns * (RANGES + 1)), float(np.log(prior / (1 - prior))), prior)
    if not len(trusted) or not len(unlabelled):
        return model
    size = len(model.weights)
    p, u = model.positions(trusted), model.positions(unlabelled)
    state = np.append(model.weights, model.bias)
    mean, spread = np.zeros((2, size + 1))

    def gradient(positions: np.ndarray, slopes: np.ndarray) -> np.ndarray:
        slopes = slopes / len(positions)
        return np.append(np.bincount(positions.ravel(), np.repeat(slopes, columns), size), slopes.sum())

    for step in range(1, STEPS + 1):
        good = 1 / (1 + np.exp(-state[p].sum(axis=1) - state[-1]))
        any_ = 1 / (1 + np.exp(-state[u].sum(axis=1) - state[-1]))
        called_bad = prior * gradient(p, good - 1)
        called_good = gradient(u, any_) - prior * gradient(p, good)
        risk = -np.log1p(-np.minimum(any_, 1 - 1e-9)).mean() + prior * np.log1p(-np.minimum(good, 1 - 1e-9)).mean()
        slope = called_bad + called_good if risk >= 0 else -called_good
        slope[:-1] += DECAY * state[:-1]
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope ** 2
        state -= LEARNING_RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    model.weights, model.bias = state[:-1], float(state[-1])
    return model


def fit_quality(trusted: DataFrame, unlabelled: DataFrame, prior: float, text_column: str = "text",
                trusted_texts: int = TRUSTED_TEXTS, unlabelled_texts: int = UNLABELLED_TEXTS,
                id_column: str = "doc_id") -> QualityModel:
    """Fit on bounded random samples; only their measures, some forty numbers a text, reach the driver.

    Samples are drawn by id, so that null and repeated texts keep their share. Rows without an id are left out.
    """

    @F.arrow_udf("array<float>")
    def measured(column: pa.Array) -> pa.Array:
        rows = [row for values in measures(column) for row in values]
        return pa.array(rows, pa.list_(pa.float32()))

    def sample(df: DataFrame, rows: int) -> np.ndarray:
        text = F.col(text_column).cast("string")
        found = about(df.where(F.col(id_column).isNotNull()), rows, F.col(id_column)).select(measured(text).alias("m")).toArrow()["m"].combine_chunks()
        return np.asarray(found.flatten()).reshape(len(found), len(MARKS) + 8)

    return fit_non_negative(sample(trusted, trusted_texts), sample(unlabelled, unlabelled_texts), prior)


def quality(text: Column, model: QualityModel) -> Column:
    """The probability, from 0 to 1, that a text is good; null counts as empty, and empty texts are scored too."""

    @F.arrow_udf("double")
    def scores(column: pa.Array) -> pa.Array:
        found = [model.score(values) for values in measures(column)]
        return pa.array(np.concatenate(found) if found else [], pa.float64())

    return scores(text.cast("string"))


def fit_on_labels(docs: DataFrame, judged: DataFrame) -> QualityModel:
    """Fit on ``docs``, trusting those with ``quality`` 1 in ``judged``; its share of them is the class prior.

    Both tables are matched by ``doc_id``. A fifth of the documents, by a checksum of the id, is held out.
    """
    training = ~held_out()
    judged = judged.where(training & F.col("quality").isNotNull()).select("doc_id", "quality")
    counts = judged.agg(F.sum(F.when(F.col("quality") == 1, 1).otherwise(0)), F.count("*")).first()
    # One more text of each kind, so that the estimate is never 0 or 1.
    prior = ((counts[0] or 0) + 1) / (counts[1] + 2)
    docs = docs.where(training).select("doc_id", "text")
    trusted = about(judged.where("quality = 1"), TRUSTED_TEXTS, F.col("doc_id"))
    return fit_quality(docs.join(F.broadcast(trusted), "doc_id", "left_semi"), docs, prior)


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; ``predicted`` is 1 from a score of 0.3 on."""
    docs = documents(spark, root)
    model = fit_on_labels(docs, labels(spark, root))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
