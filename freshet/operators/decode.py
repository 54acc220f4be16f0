"""Decode change messages into silver rows, with a quarantine for bad messages.

Each message goes through one classification step, a narrow projection with no
shuffle:

* dropped silently: tombstones (null value), empty or blank values and the
  JSON literal ``null``;
* rejected, with the first failing test as reason: ``not_object``,
  ``bad_op``, ``no_version``, ``bad_document`` (documents only) and
  ``no_key``;
* accepted: one silver row.

Messages read twice (same topic, partition and offset) are kept once. The
dedup runs after decoding, so its shuffle carries only the decoded columns a
caller keeps, not the raw payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.functions import json as J
from freshet.functions.time import epoch_ts, floor_to_second, micros_to_second, millis_to_second, utc_date
from freshet.sources.schemas import SILVER_EVENTS, SILVER_USERS

OPS = ("r", "c", "u", "d")
COUNTED_OPS = ("r", "c", "u")
MESSAGE_KEY = ["_topic", "_partition", "_seq"]

REASONS = ("not_object", "bad_op", "no_version", "bad_document", "no_key")


def _messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Message columns renamed so they cannot clash with payload fields; those of ``keep`` under their own names too."""
    return messages.select(
        *keep,
        F.col("key").alias("_key"),
        F.col("value").alias("_value"),
        F.col("topic").alias("_topic"),
        F.col("partition").alias("_partition"),
        F.col("offset").alias("_seq"),
        F.col("timestamp").alias("_message_ts"),
    )


def is_silent_drop(value: Column) -> Column:
    """Tombstones, empty or blank values and the JSON literal null carry no change."""
    return value.isNull() | value.rlike(r"^\s*$") | value.rlike(r"^\s*null\s*$")


def _envelope_checks(env: Column):
    op = J.as_string(env["op"])
    version = J.as_int(env["ts_ms"])
    return op, version


def _reason(*tests: tuple[str, Column]) -> Column:
    """The name of the first test that holds, else null."""
    expr = None
    for name, failed in tests:
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def classify_user_changes(messages: DataFrame, strict: bool = False, with_source: bool = False,
                          with_image: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver user columns plus ``_reject`` and ``_value`` for every message that is not silently dropped.

    ``strict`` keeps missing names and emails null instead of ``''``, so that
    not-null checks can see them. ``with_source`` also keeps the envelope's
    ``source`` object (``_source``, a variant) and ``after.created_at``
    (``_created_at``), ``with_image`` the row after the change (``_image``, a
    variant), and ``keep`` the message columns it names.
    """
    m = _messages(messages, keep).where(~is_silent_drop(F.col("_value")))
    fields = ["op", "ts_ms", "before", "after"] + (["source"] if with_source else [])
    m = m.withColumn("_env", J.parse_fields(F.col("_value"), fields))
    env = F.col("_env")
    op, version = _envelope_checks(env)
    after, before = env["after"], env["before"]
    user_id = F.coalesce(J.as_int(after, "$.user_id"), J.as_int(before, "$.user_id"))
    m = m.select("*", op.alias("_op"), version.alias("_version"), user_id.alias("user_id"))
    is_delete = F.col("_op") == F.lit("d")
    reject = _reason(
        ("not_object", ~J.is_object(env)),
        ("bad_op", F.col("_op").isNull() | ~F.col("_op").isin(*OPS)),
        ("no_version", F.col("_version").isNull()),
        ("no_key", F.col("user_id").isNull()),
    )

    def text(field: str) -> Column:
        value = J.as_text(after, f"$.{field}")
        return value if strict else F.coalesce(value, F.lit(""))

    updated = micros_to_second(J.as_int(after, "$.updated_at"))
    extras = (
        [env["source"].alias("_source"), micros_to_second(J.as_int(after, "$.created_at")).alias("_created_at")]
        if with_source
        else []
    )
    return m.select(
        F.col("user_id"),
        text("full_name").alias("full_name"),
        text("email").alias("email"),
        F.when(is_delete, epoch_ts()).otherwise(F.coalesce(updated, epoch_ts())).alias("updated_at"),
        F.col("_version"),
        is_delete.cast("int").alias("is_deleted"),
        F.col("_op"),
        floor_to_second(F.col("_message_ts")).alias("_ingested_at"),
        F.col("_seq"),
        F.col("_partition"),
        F.col("_topic"),
        reject.alias("_reject"),
        F.col("_value"),
        F.col("_message_ts"),
        *extras,
        *([after.alias("_image")] if with_image else []),
        *keep,
    )


def _key_oid(key: Column) -> Column:
    """The ``$oid`` inside the key's ``id`` string: ``{"id": "{\\"$oid\\": \\"...\\"}"}``."""
    id_text = J.as_string(J.parse_fields(key, ["id"])["id"])
    return J.as_text(J.parse_fields(id_text, ["$oid"])["$oid"])


def classify_event_changes(messages: DataFrame, strict: bool = False, with_source: bool = False,
                           with_image: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver event columns plus ``_reject`` and ``_value`` for every message that is not silently dropped.

    The document travels as a JSON string in ``after``. ``strict`` keeps a
    missing event type and date null instead of ``''`` and 1970-01-01.
    ``with_source`` also keeps the envelope's ``source`` object (``_source``),
    ``with_image`` the whole document (``_image``, a variant), and ``keep`` the
    message columns it names.
    """
    m = _messages(messages, keep).where(~is_silent_drop(F.col("_value")))
    fields = ["op", "ts_ms", "after"] + (["source"] if with_source else [])
    m = m.withColumn("_env", J.parse_fields(F.col("_value"), fields))
    env = F.col("_env")
    op, version = _envelope_checks(env)
    doc_text = J.as_string(env["after"])
    m = m.select(
        "*",
        op.alias("_op"),
        version.alias("_version"),
        J.parse_fields(doc_text, ["_id", "user_id", "event_type", "ts", "metadata"]).alias("_doc"),
    )
    doc = F.col("_doc")
    is_delete = F.col("_op") == F.lit("d")
    event_id = F.when(is_delete, _key_oid(F.col("_key"))).otherwise(J.as_text(doc["_id"], "$.$oid"))
    m = m.withColumn("event_id", event_id)
    reject = _reason(
        ("not_object", ~J.is_object(env)),
        ("bad_op", F.col("_op").isNull() | ~F.col("_op").isin(*OPS)),
        ("no_version", F.col("_version").isNull()),
        ("bad_document", ~is_delete & ~J.is_object(doc)),
        ("no_key", F.col("event_id").isNull()),
    )
    event_type = J.as_text(doc["event_type"])
    stamp = millis_to_second(J.as_int(doc["ts"], "$.$date"))
    metadata = J.as_json(doc["metadata"])
    if not strict:
        event_type = F.coalesce(event_type, F.lit(""))
        stamp = F.coalesce(stamp, epoch_ts())
    metadata = F.coalesce(metadata, F.lit(""))
    return m.select(
        F.col("event_id"),
        J.as_int(doc["user_id"]).alias("user_id"),
        event_type.alias("event_type"),
        stamp.alias("timestamp"),
        metadata.alias("metadata"),
        F.col("_op"),
        F.col("_version"),
        F.col("_seq"),
        F.col("_partition"),
        F.col("_topic"),
        floor_to_second(F.col("_message_ts")).alias("_ingested_at"),
        utc_date(stamp).alias("event_date"),
        reject.alias("_reject"),
        F.col("_value"),
        F.col("_message_ts"),
        *([env["source"].alias("_source")] if with_source else []),
        *([F.try_parse_json(doc_text).alias("_image")] if with_image else []),
        *keep,
    )


def accepted_rows(classified: DataFrame, columns: list[str]) -> DataFrame:
    """Accepted rows, one per distinct message.

    The dedup runs before the reject filter on purpose: a predicate on a
    decoded column cannot cross the dedup aggregate, so Catalyst cannot
    inline the JSON parse into a pushed-down filter and parse every payload
    a second time.
    """
    return (
        classified.select(*columns, "_reject")
        .dropDuplicates(MESSAGE_KEY)
        .where(F.col("_reject").isNull())
        .drop("_reject")
    )


def decode_user_changes(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Silver user rows: one per accepted distinct message, delete markers included."""
    return accepted_rows(classify_user_changes(messages, strict), SILVER_USERS.fieldNames())


def decode_event_changes(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Silver event rows: one per accepted distinct message, deletes included."""
    return accepted_rows(classify_event_changes(messages, strict), SILVER_EVENTS.fieldNames())


def distinct_classified(classified: DataFrame, columns: list[str]) -> DataFrame:
    """One row per distinct message: ``columns``, ``_reject``, and the raw ``_value`` of rejects only.

    Ingest jobs persist this once and write both silver and the quarantine
    from it, so each payload is parsed once; the shuffle of the dedup carries
    the raw payload only for the few rejected messages.
    """
    value = F.when(F.col("_reject").isNotNull(), F.col("_value")).alias("_value")
    return classified.select(*columns, "_reject", value).dropDuplicates(MESSAGE_KEY)


def rejects_of(distinct: DataFrame) -> DataFrame:
    """Quarantine rows ``(topic, partition, offset, reason, value)`` of ``distinct_classified`` output."""
    return distinct.where(F.col("_reject").isNotNull()).select(
        F.col("_topic").alias("topic"),
        F.col("_partition").alias("partition"),
        F.col("_seq").alias("offset"),
        F.col("_reject").alias("reason"),
        F.col("_value").alias("value"),
    )


def rejected_messages(classified: DataFrame) -> DataFrame:
    """Quarantine rows ``(topic, partition, offset, reason, value)`` of one classified feed."""
    return (
        classified.select(
            F.col("_topic").alias("topic"),
            F.col("_partition").alias("partition"),
            F.col("_seq").alias("offset"),
            F.col("_reject").alias("reason"),
            F.when(F.col("_reject").isNotNull(), F.col("_value")).alias("value"),
        )
        .dropDuplicates(["topic", "partition", "offset"])
        .where(F.col("reason").isNotNull())
    )


def rejects_per_day(classified: DataFrame) -> DataFrame:
    """Rejected distinct messages per topic, reason and UTC day of arrival."""
    return (
        classified.select(*MESSAGE_KEY, "_reject", "_message_ts")
        .dropDuplicates(MESSAGE_KEY)
        .where(F.col("_reject").isNotNull())
        .groupBy(F.col("_topic").alias("topic"), F.col("_reject").alias("reason"),
                 utc_date(F.col("_message_ts")).alias("day"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def counted_events(events_silver: DataFrame) -> DataFrame:
    """Events that count toward activity: snapshots, inserts and updates with a user."""
    return events_silver.where(F.col("_op").isin(*COUNTED_OPS) & F.col("user_id").isNotNull())


def distinct_activity(classified: DataFrame, *more: Column) -> DataFrame:
    """``user_id`` and ``timestamp`` of counted events, and ``more`` columns, one row per distinct message.

    Beside its key a message carries only numbers, a time and a flag through the dedup, so Spark can hash the
    messages; text columns would force it to sort them.
    """
    counted = F.col("_reject").isNull() & F.col("_op").isin(*COUNTED_OPS) & F.col("user_id").isNotNull()
    return (
        classified.select(*MESSAGE_KEY, "user_id", "timestamp", *more, counted.alias("_counted"))
        .dropDuplicates(MESSAGE_KEY)
        .where("_counted")
        .drop(*MESSAGE_KEY, "_counted")
    )


def staged_events(events_silver: DataFrame) -> DataFrame:
    """The staging view of events: ``user_id, event_type, timestamp, metadata``."""
    return events_silver.select("user_id", "event_type", "timestamp", "metadata")


def stamp_ingestion(df: DataFrame, now: Column | None = None, column: str = "_ingested_at") -> DataFrame:
    """Set the ingestion time column, to ``now`` or to the current timestamp."""
    return df.withColumn(column, now if now is not None else F.current_timestamp())
