"""Declared schemas of every stored table. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


# A change message as a Kafka consumer sees it.
MESSAGE = _schema(
    ("key", StringType()),
    ("value", StringType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
)

# Versioned user rows: one per accepted change message, delete markers included.
SILVER_USERS = _schema(
    ("user_id", LongType()),
    ("full_name", StringType()),
    ("email", StringType()),
    ("updated_at", TimestampType()),
    ("_version", LongType()),
    ("is_deleted", IntegerType()),
    ("_op", StringType()),
    ("_ingested_at", TimestampType()),
    ("_seq", LongType()),
    ("_partition", IntegerType()),
    ("_topic", StringType()),
)

# Event rows: one per accepted change message, deletes included.
SILVER_EVENTS = _schema(
    ("event_id", StringType()),
    ("user_id", LongType()),
    ("event_type", StringType()),
    ("timestamp", TimestampType()),
    ("metadata", StringType()),
    ("_op", StringType()),
    ("_version", LongType()),
    ("_seq", LongType()),
    ("_partition", IntegerType()),
    ("_topic", StringType()),
    ("_ingested_at", TimestampType()),
    ("event_date", DateType()),
)

# Quarantine of messages that cannot be decoded.
REJECTS = _schema(
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("reason", StringType()),
    ("value", StringType()),
)

# Messages that a decoder set aside, as they were, with its reason.
QUARANTINE = _schema(
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("key", StringType()),
    ("value", StringType()),
    ("timestamp", TimestampType()),
    ("reason", StringType()),
    ("quarantined_at", TimestampType()),
)

# The daily activity table, versioned by _updated_at.
GOLD = _schema(
    ("date", DateType()),
    ("user_id", LongType()),
    ("full_name", StringType()),
    ("email", StringType()),
    ("total_events", LongType()),
    ("last_event_at", TimestampType()),
    ("_updated_at", TimestampType()),
)

USER_SNAPSHOTS = _schema(
    ("snapshot_at", TimestampType()),
    ("user_id", LongType()),
    ("full_name", StringType()),
    ("email", StringType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

LEGACY_USER_FEED = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("email", StringType()),
    ("created_at", StringType()),
    ("_partition", IntegerType()),
    ("_offset", LongType()),
    ("_ingested_at", TimestampType()),
)

LEGACY_EVENT_FEED = _schema(
    ("_id", StringType()),
    ("event_type", StringType()),
    ("amount", DecimalType(10, 2)),
    ("user_id", LongType()),
    ("timestamp", StringType()),
    ("_partition", IntegerType()),
    ("_offset", LongType()),
    ("_ingested_at", TimestampType()),
)

LEGACY_SILVER_USERS = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("email", StringType()),
    ("created_at", TimestampType()),
    ("_ingested_at", TimestampType()),
)

LEGACY_SILVER_EVENTS = _schema(
    ("event_id", StringType()),
    ("event_type", StringType()),
    ("amount", DecimalType(10, 2)),
    ("user_id", LongType()),
    ("timestamp", TimestampType()),
    ("_ingested_at", TimestampType()),
    ("_partition", IntegerType()),
    ("_offset", LongType()),
)

CONSUMER_OFFSETS = _schema(
    ("group_id", StringType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("committed_offset", LongType()),
    ("sampled_at", TimestampType()),
)

ALERT_SAMPLES = _schema(
    ("rule", StringType()),
    ("series", StringType()),
    ("eval_ts", TimestampType()),
    ("value", DoubleType()),
)

ALERT_RULES = _schema(
    ("rule", StringType()),
    ("comparator", StringType()),
    ("threshold", DoubleType()),
    ("interval_s", LongType()),
    ("pending_s", LongType()),
    ("severity", StringType()),
)

ALERT_STATES = _schema(
    ("rule", StringType()),
    ("series", StringType()),
    ("eval_ts", TimestampType()),
    ("value", DoubleType()),
    ("state", StringType()),
    ("severity", StringType()),
    ("transition", BooleanType()),
)

# Stored tables of a table folder and their schemas.
TABLES = {
    "user_change_log": MESSAGE,
    "event_change_log": MESSAGE,
    "user_snapshots": USER_SNAPSHOTS,
    "legacy_user_feed": LEGACY_USER_FEED,
    "legacy_event_feed": LEGACY_EVENT_FEED,
    "consumer_offsets": CONSUMER_OFFSETS,
    "alert_samples": ALERT_SAMPLES,
    "alert_rules": ALERT_RULES,
    "user_activity_daily": GOLD,
    "message_quarantine": QUARANTINE,
}
