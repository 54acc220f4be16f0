"""What becomes of quarantined messages when they are decoded again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.operators.decode import classify_event_changes, classify_user_changes, is_silent_drop

DECODERS = {"postgres.public.users": classify_user_changes, "mongo.commerce.events": classify_event_changes}
MESSAGE = ["key", "value", "topic", "partition", "offset", "timestamp"]
OUTCOMES = ("accepted", "ignored", "rejected")


def replay(quarantined: DataFrame) -> DataFrame:
    """Every distinct message as it was, with its former ``reason`` and its ``outcome`` now.

    ``accepted`` messages give a silver row, ``ignored`` ones are dropped silently, and the others are ``rejected``, as is any
    message of a topic that has no decoder.
    """
    known = F.col("topic").isin(*DECODERS)
    parts = [quarantined.where(~known | is_silent_drop(F.col("value"))).select(
        *MESSAGE, "reason", F.when(known, "ignored").otherwise("rejected").alias("outcome"))]
    for topic, classify in DECODERS.items():
        decoded = classify(quarantined.where(F.col("topic") == topic), keep=("key", "reason"))
        parts.append(decoded.select(
            "key", F.col("_value").alias("value"), F.col("_topic").alias("topic"), F.col("_partition").alias("partition"),
            F.col("_seq").alias("offset"), F.col("_message_ts").alias("timestamp"), "reason",
            F.when(F.col("_reject").isNull(), "accepted").otherwise("rejected").alias("outcome")))
    return reduce(DataFrame.unionByName, parts).dropDuplicates(["topic", "partition", "offset"])


def outcomes_per_reason(replayed: DataFrame) -> DataFrame:
    """Messages per topic and former reason, and how many of them had each outcome."""
    return replayed.groupBy("topic", "reason").agg(
        F.count("*").alias("quarantined"), *[F.count_if(F.col("outcome") == x).cast("long").alias(x) for x in OUTCOMES])
