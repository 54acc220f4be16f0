"""The older standalone path: flat user and event feeds, typed and loaded without envelopes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.operators.versions import last_write_wins

# Accepted timestamp texts: "YYYY-MM-DD HH:MM:SS" or with "T", each with an
# optional fraction and an optional trailing "Z", and a bare "YYYY-MM-DD".
DATETIME_TEXT = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d+)?Z?$"
DATE_TEXT = r"^(\d{4})-(\d{2})-(\d{2})$"


def parse_timestamp_text(text: Column) -> Column:
    """Parse a timestamp text as UTC, floored to the second; null for any other form."""

    def part(pattern: str, i: int) -> Column:
        return F.regexp_extract(text, pattern, i).cast("int")

    full = F.try_make_timestamp(
        part(DATETIME_TEXT, 1), part(DATETIME_TEXT, 2), part(DATETIME_TEXT, 3),
        part(DATETIME_TEXT, 4), part(DATETIME_TEXT, 5), part(DATETIME_TEXT, 6).cast("decimal(16,6)"), F.lit("UTC"),
    )
    day = F.try_make_timestamp(
        part(DATE_TEXT, 1), part(DATE_TEXT, 2), part(DATE_TEXT, 3), F.lit(0), F.lit(0),
        F.lit(0).cast("decimal(16,6)"), F.lit("UTC"),
    )
    return F.when(text.rlike(DATETIME_TEXT), full).when(text.rlike(DATE_TEXT), day)


def typed_users(feed: DataFrame) -> DataFrame:
    """The flat user feed with ``created_at`` parsed; one row per distinct arrival."""
    return feed.dropDuplicates(["_partition", "_offset"]).select(
        "id", "name", "email", parse_timestamp_text(F.col("created_at")).alias("created_at"),
        "_ingested_at", "_partition", "_offset",
    )


def legacy_users(feed: DataFrame) -> DataFrame:
    """Current legacy users: the last arrival of each id, by ``(_ingested_at, _partition, _offset)``."""
    latest = last_write_wins(typed_users(feed), ["id"], ["_ingested_at", "_partition", "_offset"])
    return latest.select("id", "name", "email", "created_at", "_ingested_at")


def typed_events(feed: DataFrame) -> DataFrame:
    """The flat event feed typed: ``_id`` renamed to ``event_id``, the time text parsed; one row per distinct arrival."""
    return feed.dropDuplicates(["_partition", "_offset"]).select(
        F.col("_id").alias("event_id"), "event_type", "amount", "user_id",
        parse_timestamp_text(F.col("timestamp")).alias("timestamp"), "_ingested_at", "_partition", "_offset",
    )


# The flat feeds as they travel: one JSON row per message, either as the value
# itself or as the ``after`` object of an envelope.

FLAT_USER = "id bigint, name string, email string, created_at string"
FLAT_EVENT = "_id string, event_type string, amount decimal(10,2), user_id bigint, timestamp string"


def _flat_rows(messages: DataFrame, schema: str) -> DataFrame:
    payload = F.coalesce(F.get_json_object(F.col("value"), "$.after"), F.col("value"))
    return (
        messages.where(F.col("value").isNotNull())
        .select(F.from_json(payload, schema).alias("_row"), F.col("partition").alias("_partition"),
                F.col("offset").alias("_offset"), F.col("timestamp").alias("_ingested_at"))
        .where(F.col("_row").isNotNull())
        .select("_row.*", "_partition", "_offset", "_ingested_at")
    )


def read_flat_users(messages: DataFrame) -> DataFrame:
    """Flat user rows from messages (``id, name, email, created_at`` as text, plus the message position).

    Messages without a payload, or whose envelope has a null ``after``, give no row.
    The result has the columns of the stored flat user feed, so ``typed_users`` applies.
    """
    return _flat_rows(messages, FLAT_USER)


def read_flat_events(messages: DataFrame) -> DataFrame:
    """Flat event rows from messages, ``amount`` as decimal(10,2); the columns of the stored flat event feed."""
    return _flat_rows(messages, FLAT_EVENT)
