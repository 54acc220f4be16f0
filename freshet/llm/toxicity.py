"""Toxicity by cumulative-link ordinal regression: how severe a text is, on an ordered scale of grades.

A text is the set of telling words and word beginnings it holds; beginnings catch inflected and coined forms. One
weight per feature is shared by all grades, and each grade has its own threshold: the probability that a text reaches
grade k is logistic in its summed weights less threshold k. The expected severity is the sum of these probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.blocks import SpanHasher, code_points, edges, letters, runs, text_blocks
from freshet.llm.samples import about
from freshet.llm.tables import documents, labels, written

# About how many texts with and without toxicity the model is fitted on, and how many features it keeps.
SAMPLE_TEXTS = 5_000
FEATURES = 2_000
# A feature is telling if chance alone would put so many of its texts among the toxic ones less often than this.
CHANCE = 1e-3
# Common words of long texts are telling too, if only a little; a feature must be this many times as frequent.
LIFT = 10
PREFIX_LETTERS = (4, 5, 6)
GRADES = 3
STEPS = 1000
LEARNING_RATE = 0.1
DECAY = 1e-5
TOXIC = 0.5


def features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each block: its number of texts, and row and hash of every word and word beginning in lower case."""
    for block in text_blocks(column):
        _, codes, places = code_points(block)
        codes = letters()[codes]
        starts, ends = runs(codes > 0, edges(places, len(codes)))
        rows = np.searchsorted(places, starts, side="right") - 1
        hasher = SpanHasher(codes)
        found = [(rows, hasher(starts, ends))]
        for size in PREFIX_LETTERS:
            longer = ends - starts > size
            # A beginning isn't the same feature as a whole word of the same letters.
            found.append((rows[longer], ~hasher(starts[longer], starts[longer] + size)))
        yield len(places) - 1, np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


@dataclass
class SeverityModel:
    """Hashes of the features in ascending order, a weight for each, and the grades' thresholds, also ascending."""

    hashes: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def held(self, rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which texts hold which of the model's features, each pair once."""
        if not len(self.hashes):
            return rows[:0], rows[:0]
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        hit = self.hashes[at] == hashes
        pairs = np.unique(rows[hit] * len(self.hashes) + at[hit])
        return pairs // len(self.hashes), pairs % len(self.hashes)

    def reach(self, texts: int, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """For each text the probability that it reaches grade 1, 2 and so on."""
        sums = np.bincount(rows, self.weights[columns], texts)
        return logistic(sums[:, None] - self.thresholds)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_ordinal(texts: int, rows: np.ndarray, columns: np.ndarray, size: int, grades: np.ndarray,
                shares: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of largest likelihood, by Adam over the whole sample; ``shares`` weight the texts."""
    steps = np.arange(1, top + 1)
    # The first threshold, then the logarithms of the gaps between them, so that they stay in order.
    state = np.concatenate((np.zeros(size), [2.0], np.zeros(top - 1)))
    mean, spread = np.zeros((2, len(state)))
    each = np.arange(texts)
    for step in range(1, STEPS + 1):
        gaps = np.exp(state[size + 1:])
        thresholds = state[size] + np.concatenate(([0.0], np.cumsum(gaps)))
        reached = logistic(np.bincount(rows, state[columns], texts)[:, None] - thresholds)
        bounds = np.column_stack((np.ones(texts), reached, np.zeros(texts)))
        slopes = bounds * (1 - bounds)
        likely = np.maximum(bounds[each, grades] - bounds[each, grades + 1], 1e-12)
        by_threshold = ((grades[:, None] == steps) * slopes[:, 1:-1] - (grades[:, None] + 1 == steps) * slopes[:, 1:-1]
                        ) * (shares / likely)[:, None]
        slope = np.zeros(len(state))
        slope[:size] = -np.bincount(columns, by_threshold.sum(axis=1)[rows], size) + DECAY * state[:size]
        totals = by_threshold.sum(axis=0)
        slope[size] = totals.sum()
        slope[size + 1:] = np.cumsum(totals[::-1])[::-1][1:] * gaps
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope ** 2
        state -= LEARNING_RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return state[:size], state[size] + np.concatenate(([0.0], np.cumsum(np.exp(state[size + 1:]))))


def fit_severity(judged: DataFrame, text_column: str = "text", grade_column: str = "grade",
                 sample_texts: int = SAMPLE_TEXTS, kept_features: int = FEATURES) -> SeverityModel:
    """Fit on texts with whole-number grades from 0 (harmless) up; rows without text or grade are left out.

    If the only grades are 0 and 1, the toxic texts are graded from 1 to 3 by how many telling features they hold, a
    third of them each. The model is fitted on about ``sample_texts`` texts of grade 0 and as many above, weighted
    back to their shares. Without texts of both kinds no text is found toxic.
    """
    judged = judged.select(F.col(text_column).cast("string").alias("text"),
                           F.col(grade_column).cast("int").alias("grade")).dropna()
    sample, sizes = _sample(judged, F.col("text"), sample_texts)
    return _fit(sample, sizes, sample_texts, kept_features)


def _sample(judged: DataFrame, key: Column, texts: int) -> tuple[DataFrame, np.ndarray]:
    """About ``texts`` rows of grade 0 and as many above, and how many rows of each there are."""
    harmless, toxic = judged.where("grade <= 0"), judged.where("grade > 0")
    sizes = np.array([harmless.count(), toxic.count()], dtype=np.float64)
    return about(harmless, texts, key).unionAll(about(toxic, texts, key)), sizes


def _fit(sample: DataFrame, sizes: np.ndarray, sample_texts: int, kept_features: int) -> SeverityModel:
    """Choose features, then fit; ``sample`` has columns ``text`` and ``grade``, neither of them null."""
    sample = written(sample, "toxicity")

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many harmless and toxic texts of each batch hold each feature."""
        for batch in batches:
            is_toxic = batch.column(1).to_numpy() > 0
            first = 0
            for texts, rows, hashes in features(batch.column(0)):
                order = np.lexsort((rows, hashes))
                rows, hashes = rows[order], hashes[order]
                once = np.append(True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1]))[:len(rows)]
                rows, hashes = rows[once], hashes[once]
                distinct, inverse = np.unique(hashes, return_inverse=True)
                bad = np.bincount(inverse, is_toxic[first + rows], len(distinct)).astype(np.int64)
                all_ = np.bincount(inverse, minlength=len(distinct))
                first += texts
                yield pa.RecordBatch.from_arrays(
                    [pa.array(distinct.view(np.int64)), pa.array(bad), pa.array(all_ - bad)],
                    ["feature", "toxic", "harmless"])

    counted = sample.mapInArrow(count_features, "feature long, toxic long, harmless long")
    seen = np.maximum(np.minimum(sizes, sample_texts), 1)
    # Chernoff's bound: the logarithm of how unlikely it is that so many of a feature's texts are toxic by chance.
    share = float(seen[1] / seen.sum())
    toxic_texts, all_texts = F.col("toxic"), F.col("toxic") + F.col("harmless")
    evidence = toxic_texts * F.log(toxic_texts / (all_texts * share)) + F.when(F.col("harmless") > 0, F.col(
        "harmless") * F.log(F.col("harmless") / (all_texts * (1 - share)))).otherwise(0.0)
    chosen = (counted.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless"))
              .where((toxic_texts / float(seen[1]) >= LIFT * F.col("harmless") / float(seen[0])) & (evidence > float(-np.log(CHANCE))))
              .orderBy(evidence.desc(), "feature").limit(kept_features).select("feature").toArrow())
    hashes = np.sort(chosen["feature"].to_numpy().view(np.uint64))
    model = SeverityModel(hashes, np.zeros(len(hashes)), np.full(GRADES, 10.0))
    if not sizes.all() or not len(hashes):
        return model

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = []
            for texts, rows, found in features(batch.column(0)):
                rows, columns = model.held(rows, found)
                held += np.split(columns.astype(np.int32), np.searchsorted(rows, np.arange(1, texts)))
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.list_(pa.int32())), batch.column(1)],
                                             ["held", "grade"])

    described = sample.mapInArrow(describe, "held array<int>, grade int").toArrow()
    grades = described["grade"].to_numpy().clip(0)
    held = described["held"].combine_chunks()
    counts = held.value_lengths().to_numpy()
    bad = grades > 0
    if not bad.any() or bad.all():
        return model
    if grades.max() == 1:
        limits = np.quantile(counts[bad], [1 / 3, 2 / 3])
        grades = np.where(bad, 1 + (counts[:, None] > limits).sum(axis=1), 0)
    shares = np.where(bad, sizes[1] / bad.sum(), sizes[0] / (~bad).sum()) / sizes.sum()
    rows = np.repeat(np.arange(len(grades)), counts)
    model.weights, model.thresholds = fit_ordinal(
        len(grades), rows, held.flatten().to_numpy(), len(hashes), grades, shares, int(grades.max()))
    return model


def severity(text: Column, model: SeverityModel) -> Column:
    """A struct column: ``expected_severity`` (0 to the highest grade), ``grade``, the highest grade that is reached
    with a probability of one half, and ``toxicity``, the probability of grade 1 or more.

    Null, empty and wordless texts hold no features and get the severity of such a text, near 0.
    """

    @F.arrow_udf("expected_severity double, grade int, toxicity double")
    def grade(column: pa.Array) -> pa.Array:
        reached = [model.reach(texts, *model.held(rows, hashes)) for texts, rows, hashes in features(column)]
        reached = np.concatenate(reached) if reached else np.zeros((0, len(model.thresholds)))
        return pa.StructArray.from_arrays(
            [pa.array(reached.sum(axis=1)), pa.array((reached >= TOXIC).sum(axis=1), pa.int32()),
             pa.array(np.ascontiguousarray(reached[:, 0]))],
            ["expected_severity", "grade", "toxicity"])

    return grade(text.cast("string"))


def fit_on_labels(docs: DataFrame, judged: DataFrame) -> SeverityModel:
    """Fit on the texts of ``docs`` whose ``doc_id`` has a ``toxic`` label (0 or 1) in ``judged``."""
    marked = judged.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("grade"))
    # The sample is drawn from the labels, so it is small and only its own texts are moved.
    chosen, sizes = _sample(marked, F.col("doc_id"), SAMPLE_TEXTS)
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return _fit(texts.select("text", "grade"), sizes, SAMPLE_TEXTS, FEATURES)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Grade every document; ``toxic`` tells whether it reaches grade 1."""
    docs = documents(spark, root)
    model = fit_on_labels(docs, labels(spark, root))
    return docs.select("doc_id", severity(F.col("text"), model).alias("found")).select(
        "doc_id", "found.*", (F.col("found.grade") > 0).alias("toxic"))
