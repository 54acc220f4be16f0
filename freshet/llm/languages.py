"""Language identification with unigram models over a fixed public vocabulary, summed over all segmentations.

Each language gives every piece of the vocabulary a probability. The probability of a word is the sum over all ways
to cut it into pieces, computed by the forward algorithm; that of a text is the product over its words. The piece
probabilities are learned by expectation maximisation from labelled texts. The vocabulary holds every single byte, so
each word has a segmentation.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.blocks import SpanHasher, WordTable, code_points, edges, is_letter, letters, runs, text_blocks
from freshet.llm.byte_pairs import byte_characters, default_vocabulary
from freshet.llm.tables import documents

UNKNOWN = "und"
# About how many labelled texts of each language the model is fitted on.
SAMPLE_TEXTS = 400
# With more languages than this, the most frequent ones are learned.
MOST_LANGUAGES = 200
# Longer runs of letters are scored in parts of this many characters, at most 65 bytes with the space in front.
WORD_LETTERS = 16
# Probabilities are multiplied by this for each byte, so that those of 65 bytes stay within a double's range.
BYTE_SCALE = 1000.0
ROUNDS = 4
SMOOTHING = 0.1
KNOWN_WORDS = 1_000_000


@dataclass
class LanguageModel:
    """Piece probabilities, one row per piece and one column per language."""

    languages: list[str]
    probabilities: np.ndarray
    vocabulary: str


class Pieces:
    """The vocabulary's pieces, found by hash."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            tokens = json.load(file)["model"]["vocab"]
        to_byte = byte_characters()
        spelled = sorted(bytes(map(to_byte.__getitem__, token)) for token in tokens)
        sizes = np.fromiter(map(len, spelled), np.int64, len(spelled))
        ends = np.cumsum(sizes)
        hashes = SpanHasher(np.frombuffer(b"".join(spelled), np.uint8))(ends - sizes, ends)
        order = np.argsort(hashes)
        self.hashes, self.count, self.longest = hashes[order], len(spelled), int(sizes.max())

    def arcs(self, words: list[bytes]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For each end and size of a piece: the words that hold one there, and which one. Ends come in order."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(sizes) - sizes
        hasher = SpanHasher(np.frombuffer(b"".join(words), np.uint8))
        for end in range(1, sizes.max(initial=0) + 1):
            rows = np.flatnonzero(sizes >= end)
            for size in range(1, min(end, self.longest) + 1):
                hashes = hasher(starts[rows] + end - size, starts[rows] + end)
                found = np.minimum(np.searchsorted(self.hashes, hashes), self.count - 1)
                hit = self.hashes[found] == hashes
                if hit.any():
                    yield end, size, rows[hit], found[hit]


@lru_cache(maxsize=1)
def pieces(path: str) -> Pieces:
    return Pieces(path)


def forward(words: list[bytes], table: Pieces, probabilities: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language, over all its segmentations."""
    sums = np.zeros((max(map(len, words)) + 1, len(words), probabilities.shape[1]))
    sums[0] = 1
    for end, size, rows, found in table.arcs(words):
        sums[end, rows] += sums[end - size, rows] * (probabilities[found] * BYTE_SCALE**size)
    sizes = np.fromiter(map(len, words), np.int64)
    return np.log(sums[sizes, np.arange(len(words))]) - sizes[:, None] * np.log(BYTE_SCALE)


def fit_pieces(counts: dict[str, int], table: Pieces) -> np.ndarray:
    """Piece probabilities of one language from its words' counts."""
    words = [word.encode() for word in counts]
    weights = np.fromiter(counts.values(), np.float64, len(counts))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    arcs = list(table.arcs(words))
    probabilities = np.full(table.count, 1 / table.count)
    for _ in range(ROUNDS):
        before, after = np.zeros((2, sizes.max() + 1, len(words)))
        before[0] = 1
        after[sizes, np.arange(len(words))] = 1
        for end, size, rows, found in arcs:
            before[end, rows] += before[end - size, rows] * (probabilities[found] * BYTE_SCALE**size)
        expected = np.full(table.count, SMOOTHING)
        share = weights / before[sizes, np.arange(len(words))]
        for end, size, rows, found in reversed(arcs):
            through = after[end, rows] * (probabilities[found] * BYTE_SCALE**size)
            expected += np.bincount(found, before[end - size, rows] * through * share[rows], table.count)
            after[end - size, rows] += through
        probabilities = expected / expected.sum()
    return probabilities


def _words(column: pa.Array) -> Iterator[tuple]:
    """For each block: its lower-cased code points, the words' starts and ends, and the rows' bounds among them.

    Words are runs of letters and of marks on them; marks alone, such as those of emoji, are none.
    """
    for block in text_blocks(column):
        _, codes, places = code_points(block)
        before = np.concatenate(([0], np.cumsum(is_letter()[codes])))
        codes = letters()[codes]
        starts, stops = runs(codes > 0, edges(places, len(codes)))
        real = before[stops] > before[starts]
        starts, stops = starts[real], stops[real]
        parts = -(-(stops - starts) // WORD_LETTERS)
        part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(starts, parts) + part * WORD_LETTERS
        ends = np.minimum(np.repeat(stops, parts), starts + WORD_LETTERS)
        yield codes, starts, ends, np.searchsorted(starts, places)


def _spell(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    """Words as pieces begin them: with a space in front."""
    text = codes.astype("<u4").tobytes()
    return [" " + text[4 * a:4 * b].decode("utf-32-le") for a, b in zip(starts.tolist(), ends.tolist())]


def fit_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang",
                  sample_texts: int = SAMPLE_TEXTS, vocabulary: str | None = None, id_column: str = "doc_id",
                  most_languages: int = MOST_LANGUAGES) -> LanguageModel:
    """Fit one unigram model per language on a random sample of about ``sample_texts`` texts of each.

    Rows are drawn by ``id_column``, so repeated texts count as often as they occur. Rows without text or language are left
    out, as are languages beyond the ``most_languages`` most frequent ones. The sample's word counts, whose size that bound fixes, are all that
    reaches the driver.
    """
    path = vocabulary or default_vocabulary()
    text = F.col(text_column).cast("string")
    known = labelled.select(text.alias("text"), F.col(language_column).cast("string").alias("lang"),
                            F.xxhash64(F.col(id_column), text).alias("draw")).dropna()
    sizes = known.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(most_languages)
    chosen = known.join(F.broadcast(sizes), "lang").where(
        F.pmod("draw", F.lit(1_000_000)) * F.col("n") < sample_texts * 1_000_000)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            names = batch.column(1).to_pylist()
            first = 0
            for codes, starts, ends, bounds in _words(batch.column(0)):
                words = _spell(codes, starts, ends)
                for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]), first):
                    counts.update((names[row], word) for word in words[a:b])
                first += len(bounds) - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[0] for x in counts], pa.string()), pa.array([x[1] for x in counts], pa.string()),
             pa.array(counts.values(), pa.int64())], ["lang", "word", "n"])

    found: dict[str, dict[str, int]] = {}
    counted = chosen.select("text", "lang").mapInArrow(count_words, "lang string, word string, n long")
    for lang, word, n in counted.groupBy("lang", "word").agg(F.sum("n")).toLocalIterator():
        found.setdefault(lang, {})[word] = n
    languages = sorted(found)
    fitted = [fit_pieces(found[lang], pieces(path)) for lang in languages]
    return LanguageModel(languages, np.stack(fitted, axis=1) if fitted else np.zeros((pieces(path).count, 0)), path)


class Scorer:
    """Scores texts with one model, and keeps the scores of the words it has met."""

    def __init__(self, model: LanguageModel):
        self.model, self.pieces = model, pieces(model.vocabulary)
        self.words = WordTable(KNOWN_WORDS)
        self.forget()

    def forget(self) -> None:
        self.scores = [np.zeros((0, len(self.model.languages)))]

    def add(self, words: list[str]) -> None:
        for i in range(0, len(words), 20_000):
            self.scores.append(forward([w.encode() for w in words[i:i + 20_000]], self.pieces,
                                       self.model.probabilities))

    def __call__(self, column: pa.Array) -> pa.Array:
        names, shares = [], []
        for codes, starts, ends, bounds in _words(column):
            rows = self.words.find(SpanHasher(codes)(starts, ends), self.forget,
                                   lambda at: self.add(_spell(codes, starts[at], ends[at])))
            self.scores = [np.concatenate(self.scores)]
            sums = np.concatenate((np.zeros((1, len(self.model.languages))), np.cumsum(self.scores[0][rows], axis=0)))
            totals = sums[bounds[1:]] - sums[bounds[:-1]]
            for total, empty in zip(totals, bounds[1:] == bounds[:-1]):
                best = None if empty or not len(total) else int(np.argmax(total))
                names.append(UNKNOWN if best is None else self.model.languages[best])
                shares.append(0.0 if best is None else float(1 / np.exp(total - total[best]).sum()))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(shares, pa.float64())],
                                          ["lang_pred", "score"])


def identify_language(text: Column, model: LanguageModel) -> Column:
    """A struct column: ``lang_pred``, and ``score``, its probability among the model's languages (0 to 1).

    Texts that are null or hold no letter, and all texts under a model of no language, give ``und`` and 0.
    Of equally probable languages the first by name is taken.
    """

    @F.arrow_udf("lang_pred string, score double")
    def identify(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(model)
        for column in columns:
            yield scorer(column)

    return identify(text.cast("string"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document, from a model that a third of the documents had no part in."""
    docs = documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify_language(F.col("text"), model).alias("found")
                       ).select("doc_id", "held_out", "found.*")
