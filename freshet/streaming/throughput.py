"""Live per-minute ingest counts, computed incrementally.

Each micro-batch counts its own new messages per minute of ingestion time and
writes the counts to its own folder; readers add them up. A message read twice
counts once, whenever the copy arrives, and none is dropped as late. What is
kept besides the counts is one narrow row per message.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from freshet.operators.decode import classify_event_changes
from freshet.streaming.batches import read_batches, write_batch
from freshet.streaming.ingest import first_reads

WINDOW_COUNTS = StructType([
    StructField("window_start", TimestampType(), True),
    StructField("window_end", TimestampType(), True),
    StructField("rows", LongType(), True),
])


def minute_counts(rows: DataFrame) -> DataFrame:
    """Rows per tumbling one-minute window of ``_ingested_at``."""
    return rows.groupBy(F.window("_ingested_at", "1 minute")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "rows"
    )


def stream_throughput(messages: DataFrame, location: str, checkpoint: str, trigger: dict | None = None,
                      classify: Callable[[DataFrame], DataFrame] = classify_event_changes) -> StreamingQuery:
    """Start counting the accepted messages of a topic per minute; ``classify`` is the topic's decoder."""

    def run(batch: DataFrame, batch_id: int) -> None:
        new = first_reads(batch, batch_id, f"{location}/messages", classify)
        write_batch(minute_counts(new.where("accepted")), f"{location}/counts", batch_id)

    return (
        messages.writeStream.queryName("throughput")
        .foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_throughput(spark: SparkSession, location: str, name: str = "events") -> DataFrame:
    """Current count of every minute that holds a row, under the column ``name``."""
    counts = read_batches(spark, f"{location}/counts", WINDOW_COUNTS)
    return counts.groupBy("window_start", "window_end").agg(F.sum("rows").alias(name))
