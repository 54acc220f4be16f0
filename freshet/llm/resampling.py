"""Importance resampling: draw the documents that look most like a target collection.

Features are words, or words and pairs of neighbouring words, hashed to buckets by their CRC-32. A bucket's gain says how
much more often it occurs in the target than in the documents, and a document's weight is the mean gain of its features.
Random noise turns the highest weights into a random draw in proportion to them.

The vocabulary has a head and a tail. Words and pairs are counted over all documents; each task gets the CRC values and
buckets of the frequent ones ready made, and a frequent word's CRC also begins those of its pairs. Features outside the
head are hashed where they occur. Both ways give the same bucket, so the totals are exact whatever
the head holds.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshet.llm.tables import documents, free_name, written
from freshet.sources.tables import table_path

BUCKETS = 10_000
PERCENT = 10
LEAST_WORDS = 20
SEED = "2024"

HEAD_WORDS = 20_000
HEAD_PAIRS = 50_000
# Longer features aren't kept in the head, so that its size is bounded.
HEAD_BYTES = 64
# A task sends its counts on when it holds more distinct features than this.
TALLIED = 500_000

# ASCII letters and digits, and everything beyond ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


class WordStates(dict):
    """CRC-32 of frequent words; any other word is hashed when asked for."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class PairBuckets(dict):
    """Buckets of frequent pairs; any other pair's CRC goes on from that of its first word."""

    def __init__(self, pairs: list[tuple[bytes, bytes]], states: WordStates, buckets: int):
        self.states, self.buckets = states, buckets
        super().__init__((pair, self[pair]) for pair in pairs)

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return crc32(b" " + pair[1], self.states[pair[0]]) % self.buckets


class Features:
    """Finds the buckets of a text's features, given the frequent words and pairs."""

    def __init__(self, words: list[str], pairs: list[str], buckets: int, longest: int):
        self.buckets, self.longest = buckets, longest
        self.states = WordStates((word, crc32(word)) for word in map(str.encode, words))
        self.pairs = PairBuckets([tuple(pair.encode().split(b" ")) for pair in pairs], self.states, buckets)

    def of(self, text: str | None) -> tuple[int, np.ndarray]:
        """The number of words, and the bucket of every feature; repeated features count each time."""
        words = WORD.findall((text or "").encode().lower())
        found = np.fromiter(map(self.states.__getitem__, words), np.int64, len(words)) % self.buckets
        if self.longest == 2 and len(words) > 1:
            pairs = np.fromiter(map(self.pairs.__getitem__, zip(words, words[1:])), np.int64, len(words) - 1)
            found = np.concatenate((found, pairs))
        return len(words), found


def frequent_features(texts: DataFrame, longest: int) -> tuple[list[str], list[str]]:
    """The words, and the pairs if these are features, of which every ``HEAD_WORDS``th or ``HEAD_PAIRS``th at least is one.

    There can be no more than that many of them. ``texts`` has one text column.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [Counter() for _ in range(longest)]
        for batch in batches:
            for text in batch.column(0):
                words = WORD.findall((text.as_py() or "").encode().lower())
                counts[0].update(words)
                if longest == 2:
                    counts[1].update(map(b" ".join, zip(words, words[1:])))
                if sum(map(len, counts)) > TALLIED:
                    yield from tallied(counts)
        yield from tallied(counts)

    counts = written(texts.mapInArrow(tally, "words int, feature string, n long").groupBy("words", "feature").agg(
        F.sum("n").alias("n")), "resampling")
    totals = {r.words: r.n for r in counts.groupBy("words").agg(F.sum("n").alias("n")).collect()}
    found = [[r.feature for r in counts.where((F.col("words") == size) & (F.col("n") * keep >= totals.get(size, 0))
                                              & (F.octet_length("feature") <= HEAD_BYTES)).collect()]
             for size, keep in ((1, HEAD_WORDS), (2, HEAD_PAIRS))[:longest]]
    return found[0], found[1] if longest == 2 else []


def tallied(counts: list[Counter]) -> Iterator[pa.RecordBatch]:
    """The counts so far, which start again from nothing."""
    for words, counter in enumerate(counts, 1):
        features, n = pa.array(counter.keys(), pa.binary()).cast(pa.string()), pa.array(counter.values(), pa.int64())
        counter.clear()
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), words, np.int32)), features, n], ["words", "feature", "n"])


def bucket_totals(texts: DataFrame, features: Features) -> np.ndarray:
    """How often each bucket occurs in a table of one text column. A task sends one row for each bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                totals += np.bincount(features.of(text.as_py())[1], minlength=features.buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    totals = np.zeros(features.buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, one occurrence added to each."""
    all_source, all_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.floor(1000 * np.log((target + 1.0) * all_source / ((source + 1.0) * all_target))).astype(np.int64)


def importance(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               buckets: int = BUCKETS, longest: int = 1) -> DataFrame:
    """Weigh each document by how much its features are those of ``target``, a table with the same text column.

    ``longest`` is 1 for words alone and 2 for words and pairs. Returns one row per document, repeated ones too:
    ``id_column``, ``n_words``, ``n_features`` and ``weight``, the mean gain rounded down. Null and empty texts have no
    features and weigh 0; so does every document if both tables are empty of words. Other columns are ignored.
    """
    text = F.col(text_column).cast("string")
    features = Features(*frequent_features(docs.select(text), longest), buckets, longest)
    gains = bucket_gains(bucket_totals(docs.select(text), features), bucket_totals(target.select(text), features))

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words, found = features.of(text.as_py())
            rows.append((words, len(found), int(gains[found].sum()) // max(1, len(found))))
        columns = np.array(rows, np.int64).reshape(-1, 3).T
        return pa.StructArray.from_arrays([pa.array(x) for x in columns], ["n_words", "n_features", "weight"])

    return docs.select(F.col(id_column), weigh(text).alias("found")).select(id_column, "found.*")


def resample(weighed: DataFrame, id_column: str = "doc_id", percent: int = PERCENT, least_words: int = LEAST_WORDS,
             seed: str = SEED) -> DataFrame:
    """Draw ``percent`` of the documents of ``least_words`` or more, without replacement, in proportion to ``exp(weight / 1000)``.

    Adds ``score``, the weight plus noise that depends on ``seed`` and the id alone, and ``rank``: 1 for the highest score,
    ties by id, null for documents that aren't drawn. Rows that share an id share their noise; a null id counts as empty
    text. An empty table gives an empty one.
    """
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256), 1, 8)
    even = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = written(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(even)))), "resampling")

    able, above, drawn = F.col("n_words") >= least_words, free_name(scored, "above"), F.col("rank")
    take = scored.where(able).count() * percent // 100
    # Scores are whole numbers within some ten thousand of 0, so there are few levels, whatever the number of documents.
    levels = scored.where(able).groupBy("score").agg(F.count("*").alias("n"))
    higher = F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")
    reached = F.broadcast(levels.select("score", higher.alias(above)).where(F.col(above) < take))
    marked = scored.join(reached, "score", "left").withColumn(above, F.when(able, F.col(above)))
    order = Window.partitionBy("score").orderBy(id_column)
    near = marked.where(F.col(above).isNotNull()).withColumn("rank", F.col(above) + F.row_number().over(order))
    far = marked.where(F.col(above).isNull()).withColumn("rank", F.lit(None).cast("long"))
    return near.withColumn("rank", F.when(drawn <= take, drawn)).unionByName(far).select(*scored.columns, "rank")


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with their likeness to the benchmark texts, and the tenth of them drawn for it."""
    target = spark.read.parquet(table_path(root, "benchmark"))
    return resample(importance(documents(spark, root), target)).select("doc_id", "n_features", "weight", "score", "rank")
