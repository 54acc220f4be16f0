"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, root)``, where ``docs`` has the columns of the documents table and ``root`` is the
folder of stored tables, and returns the documents it keeps; the last one returns where their tokens lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm import exact_duplicates, near_duplicates, packing, quality, toxicity
from freshet.llm.tables import documents, labels, written


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that reach no grade of toxicity."""
    model = toxicity.fit_on_labels(docs, labels(spark, root))
    return docs.where(toxicity.severity(F.col("text"), model)["grade"] == 0)


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that the quality model accepts."""
    model = quality.fit_on_labels(docs, labels(spark, root))
    return docs.where(quality.quality(F.col("text"), model) >= quality.ACCEPTED)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text."""
    return _without(docs, exact_duplicates.exact_duplicates(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return _without(docs, near_duplicates.near_duplicates(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return packing.packed_texts(docs)


def _without(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents that stand for their group; of rows repeated with their id, one stays, and any without an id."""
    dropped = groups.where("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(dropped.hint("merge"), "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages on the documents; each result is stored before the next stage reads it."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), f"pipeline/{name.replace(' ', '_')}")
    return docs
