"""Exact duplicates among documents, combined in three steps so that no text, however frequent, overloads a task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.tables import documents

SALTS = 64


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     salts: int = SALTS) -> DataFrame:
    """Group rows whose texts are identical, byte for byte; the row with the largest id stays.

    Equal texts are merged within each task first, then among the rows of one salt, then among the salts' winners,
    so a text that fills a third of the table reaches the last step as ``salts`` rows. Every step groups by the text
    itself beside its SHA-256 digest. Rows then find their group by digest, 64-bit hash and length. Two different
    texts equal in all three would stop the job with an error, not be merged.

    Returns one row per input row: ``id_column``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. A null
    text counts as empty. Rows without an id count in ``group_size`` and aren't kept, unless no row of the group has
    an id. Rows that share the kept id are all marked as kept. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("id"), text.alias("text"), F.sha2(text, 256).alias("digest"),
        F.xxhash64(text).alias("mark"), F.octet_length(text).alias("size"))

    salted = (rows.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(salts)))
              .groupBy("digest", "mark", "size", "text", "salt").agg(F.max("id").alias("id"), F.count("*").alias("n")))
    winners = (salted.repartition("digest")
               .groupBy("digest", "mark", "size", "text").agg(F.max("id").alias("id"), F.sum("n").alias("n")))
    groups = winners.groupBy("digest", "mark", "size").agg(
        F.max("id").alias("keep_id"), F.sum("n").alias("group_size"), F.count("*").alias("texts"))
    groups = groups.withColumn("group_size", F.when(F.col("texts") == 1, F.col("group_size")).otherwise(
        F.raise_error(F.lit("two different texts share digest, hash and length")).cast("long")))

    return rows.drop("text").join(groups.drop("texts"), ["digest", "mark", "size"]).select(
        F.col("id").alias(id_column), "keep_id", "group_size",
        F.coalesce(F.col("id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        F.col("digest").alias("text_sha256"))


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of identical texts it belongs to."""
    return exact_duplicates(documents(spark, root))


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
