"""Silver ingest jobs: decode both change logs, write silver and the quarantine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.operators.decode import (
    classify_event_changes,
    classify_user_changes,
    distinct_classified,
    rejected_messages,
    rejects_of,
    rejects_per_day,
)
from freshet.operators.as_of import join_as_of
from freshet.operators.payloads import field_profile, image_fields
from freshet.operators.quarantine import outcomes_per_reason, replay
from freshet.operators.versions import compact_versions, event_order, user_order, current_events as resolve_events
from freshet.operators.versions import user_history as periods_of
from freshet.operators.versions import version_conflicts as find_version_conflicts
from freshet.plans import inputs
from freshet.session import new_run_dir
from freshet.sources.schemas import REJECTS, SILVER_EVENTS, SILVER_USERS
from freshet.sources.tables import append_facts, append_versions, read_table, scan_table


def ingest(classified: DataFrame, columns: list[str], write_silver: Callable[[DataFrame], None], quarantine: str) -> None:
    """Hand accepted rows to ``write_silver`` and append rejects to ``quarantine``, parsing each payload once."""
    rows = distinct_classified(classified, columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_silver(rows.where(F.col("_reject").isNull()).select(*columns))
        append_versions(rejects_of(rows), quarantine)
    finally:
        rows.unpersist()


def ingest_users(messages: DataFrame, silver: str, quarantine: str) -> None:
    """Decode user change messages once; append accepted rows to ``silver`` and rejects to ``quarantine``."""
    ingest(classify_user_changes(messages), SILVER_USERS.fieldNames(), lambda rows: append_versions(rows, silver),
            quarantine)


def ingest_events(messages: DataFrame, silver: str, quarantine: str) -> None:
    """Decode event change messages once; append accepted rows to ``silver`` (by event date) and rejects."""
    ingest(
        classify_event_changes(messages), SILVER_EVENTS.fieldNames(),
        lambda rows: append_facts(rows, silver, partition_by="event_date", sort_by=("user_id", "timestamp")),
        quarantine,
    )


def users_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Decode the user change log into versioned silver user rows, delete markers included.

    Writes silver users and the quarantine under a fresh run folder and returns silver as written.
    """
    run = new_run_dir(spark, "users_to_silver")
    ingest_users(inputs.user_log(spark, root), f"{run}/users_silver", f"{run}/quarantine")
    return scan_table(spark, f"{run}/users_silver", SILVER_USERS)


def events_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Decode the event change log into silver event rows partitioned by event date, deletes included."""
    run = new_run_dir(spark, "events_to_silver")
    ingest_events(inputs.event_log(spark, root), f"{run}/events_silver", f"{run}/quarantine")
    return scan_table(spark, f"{run}/events_silver", SILVER_EVENTS).select(*SILVER_EVENTS.fieldNames())


def reject_messages(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine of both logs: undecodable messages with the first failing test as reason."""
    run = new_run_dir(spark, "reject_messages")
    rejects = rejected_messages(inputs.classified_users(spark, root)).unionByName(
        rejected_messages(inputs.classified_events(spark, root))
    )
    append_versions(rejects, f"{run}/quarantine")
    return scan_table(spark, f"{run}/quarantine", REJECTS)


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected change messages of both logs per topic, reason and day of arrival.

    A rising count for one reason points at a broken producer or connector
    before the quarantine grows large.
    """
    return rejects_per_day(inputs.classified_users(spark, root)).unionByName(
        rejects_per_day(inputs.classified_events(spark, root))
    )


def compact_user_versions(spark: SparkSession, root: str) -> DataFrame:
    """Write the latest version of every user, delete markers kept, to a new location.

    The original silver rows are left as they are; reading current users over
    the compacted rows plus newer changes gives the same answer.
    """
    run = new_run_dir(spark, "compact_user_versions")
    compacted = compact_versions(inputs.users_silver(spark, root), ["user_id"], user_order())
    compacted.write.mode("errorifexists").parquet(f"{run}/users_compacted")
    return scan_table(spark, f"{run}/users_compacted", SILVER_USERS)


def compact_event_versions(spark: SparkSession, root: str) -> DataFrame:
    """Write the latest change of every event document, delete markers kept, to a new location.

    Readers of current events then scan one row per document instead of every
    change message; resolving current events over the compacted rows plus any
    newer changes gives the same answer. The rows stay partitioned by event date.
    """
    run = new_run_dir(spark, "compact_event_versions")
    compacted = compact_versions(inputs.events_silver(spark, root), ["event_id"], event_order())
    append_facts(compacted, f"{run}/events_compacted", partition_by="event_date", sort_by=("user_id", "timestamp"))
    return scan_table(spark, f"{run}/events_compacted", SILVER_EVENTS).select(*SILVER_EVENTS.fieldNames())


def current_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per event document: latest change wins, deleted documents are gone."""
    return resolve_events(inputs.events_silver(spark, root))


def version_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """User versions held by more than one silver row, with the offset that wins."""
    return find_version_conflicts(inputs.users_silver(spark, root))


def user_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity periods of every user's name and email, for audits and reports as of a past date."""
    return periods_of(inputs.users_silver(spark, root))


def events_with_user_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every current event with its user's name and email at the time of the event.

    Later renames and deletes change no earlier event. Both are null if the user was unknown or deleted at that time.
    """
    location = f"{new_run_dir(spark, 'events_with_user_as_of')}/current_events"
    current_events(spark, root).drop("metadata").write.parquet(location)
    return join_as_of(spark.read.parquet(location), user_history(spark, root), "user_id", F.unix_millis("timestamp"),
                      ["full_name", "email"])


def quarantine_replay(spark: SparkSession, root: str) -> DataFrame:
    """Decode quarantined messages again and count, per topic and former reason, how many are accepted now.

    All messages are written with their outcome, a folder for each, so those accepted can be ingested from there.
    """
    location = f"{new_run_dir(spark, 'quarantine_replay')}/messages"
    replay(read_table(spark, root, "message_quarantine")).write.partitionBy("outcome").parquet(location)
    return outcomes_per_reason(spark.read.parquet(location))


def payload_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Fields and JSON types in the rows and documents that change messages carry, to find renamed or retyped fields."""
    users = classify_user_changes(inputs.user_log(spark, root), with_image=True)
    events = classify_event_changes(inputs.event_log(spark, root), with_image=True)
    return field_profile(image_fields(users).unionByName(image_fields(events)))


# Reference SQL (DuckDB) for the decoders, an independent statement of the
# decoding rules over the raw logs. Tests compare the Spark jobs with it.

_LIVE_MESSAGES = r"""
    SELECT key, value, topic, "partition", "offset", "timestamp",
           CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_obj
    FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM {log})
    WHERE value IS NOT NULL AND NOT regexp_matches(value, '^\s*$') AND NOT regexp_matches(value, '^\s*null\s*$')
"""

JSON_INT_SQL = "('UBIGINT', 'BIGINT')"

USER_CHANGES_SQL = rf"""
    SELECT *,
        CASE WHEN op IS NULL OR op NOT IN ('r', 'c', 'u', 'd') THEN 'bad_op' END AS op_fail
    FROM (
        SELECT *,
            CASE WHEN is_obj AND json_type(value, '$.op') = 'VARCHAR' THEN json_extract_string(value, '$.op') END AS op,
            CASE WHEN is_obj AND json_type(value, '$.ts_ms') IN {JSON_INT_SQL}
                 THEN CAST(json_extract_string(value, '$.ts_ms') AS BIGINT) END AS ver,
            CASE WHEN is_obj AND json_type(value, '$.after.user_id') IN {JSON_INT_SQL}
                      THEN CAST(json_extract_string(value, '$.after.user_id') AS BIGINT)
                 WHEN is_obj AND json_type(value, '$.before.user_id') IN {JSON_INT_SQL}
                      THEN CAST(json_extract_string(value, '$.before.user_id') AS BIGINT) END AS uid
        FROM ({_LIVE_MESSAGES.format(log="user_change_log")})
    )
"""

USER_REASON_SQL = """
    CASE WHEN NOT is_obj THEN 'not_object' WHEN op_fail IS NOT NULL THEN 'bad_op'
         WHEN ver IS NULL THEN 'no_version' WHEN uid IS NULL THEN 'no_key' END
"""

USERS_TO_SILVER_SQL = rf"""
SELECT uid AS user_id,
       coalesce(CASE WHEN is_obj THEN json_extract_string(value, '$.after.full_name') END, '') AS full_name,
       coalesce(CASE WHEN is_obj THEN json_extract_string(value, '$.after.email') END, '') AS email,
       CASE WHEN op <> 'd' AND json_type(value, '$.after.updated_at') IN {JSON_INT_SQL}
            THEN to_timestamp(floor(CAST(json_extract_string(value, '$.after.updated_at') AS BIGINT) / 1000000.0))
            ELSE to_timestamp(0) END AS updated_at,
       ver AS _version,
       CAST(op = 'd' AS INTEGER) AS is_deleted,
       op AS _op,
       date_trunc('second', "timestamp") AS _ingested_at,
       "offset" AS _seq,
       "partition" AS _partition,
       topic AS _topic
FROM ({USER_CHANGES_SQL})
WHERE ({USER_REASON_SQL}) IS NULL
"""

EVENT_CHANGES_SQL = rf"""
    SELECT *,
        CASE WHEN op = 'd' THEN key_oid WHEN doc_ok THEN json_extract_string(doc, '$._id."$oid"') END AS eid
    FROM (
        SELECT *,
            CASE WHEN doc IS NOT NULL AND json_valid(doc) THEN json_type(doc) = 'OBJECT' ELSE false END AS doc_ok,
            CASE WHEN key IS NOT NULL AND json_valid(key) THEN
                CASE WHEN json_type(key) = 'OBJECT' THEN
                    CASE WHEN json_type(key, '$.id') = 'VARCHAR' THEN
                        CASE WHEN json_valid(json_extract_string(key, '$.id')) THEN
                            CASE WHEN json_type(json_extract_string(key, '$.id')) = 'OBJECT'
                                 THEN json_extract_string(json_extract_string(key, '$.id'), '$."$oid"') END
                        END
                    END
                END
            END AS key_oid
        FROM (
            SELECT *,
                CASE WHEN is_obj AND json_type(value, '$.op') = 'VARCHAR' THEN json_extract_string(value, '$.op') END AS op,
                CASE WHEN is_obj AND json_type(value, '$.ts_ms') IN {JSON_INT_SQL}
                     THEN CAST(json_extract_string(value, '$.ts_ms') AS BIGINT) END AS ver,
                CASE WHEN is_obj AND json_type(value, '$.after') = 'VARCHAR'
                     THEN json_extract_string(value, '$.after') END AS doc
            FROM ({_LIVE_MESSAGES.format(log="event_change_log")})
        )
    )
"""

EVENT_REASON_SQL = """
    CASE WHEN NOT is_obj THEN 'not_object' WHEN op IS NULL OR op NOT IN ('r', 'c', 'u', 'd') THEN 'bad_op'
         WHEN ver IS NULL THEN 'no_version' WHEN op <> 'd' AND NOT doc_ok THEN 'bad_document'
         WHEN eid IS NULL THEN 'no_key' END
"""

EVENTS_TO_SILVER_SQL = rf"""
SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS event_date FROM (
SELECT eid AS event_id,
       CASE WHEN doc_ok AND json_type(doc, '$.user_id') IN {JSON_INT_SQL}
            THEN CAST(json_extract_string(doc, '$.user_id') AS BIGINT) END AS user_id,
       coalesce(CASE WHEN doc_ok THEN json_extract_string(doc, '$.event_type') END, '') AS event_type,
       CASE WHEN doc_ok AND json_type(doc, '$.ts."$date"') IN {JSON_INT_SQL}
            THEN to_timestamp(floor(CAST(json_extract_string(doc, '$.ts."$date"') AS BIGINT) / 1000.0))
            ELSE to_timestamp(0) END AS "timestamp",
       CASE WHEN doc_ok AND json_type(doc, '$.metadata') <> 'NULL'
            THEN CAST(json_extract(doc, '$.metadata') AS VARCHAR) ELSE '' END AS metadata,
       op AS _op,
       ver AS _version,
       "offset" AS _seq,
       "partition" AS _partition,
       topic AS _topic,
       date_trunc('second', "timestamp") AS _ingested_at
FROM ({EVENT_CHANGES_SQL})
WHERE ({EVENT_REASON_SQL}) IS NULL
)
"""

REJECT_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset", ({USER_REASON_SQL}) AS reason, value
FROM ({USER_CHANGES_SQL}) WHERE ({USER_REASON_SQL}) IS NOT NULL
UNION ALL
SELECT topic, "partition", "offset", ({EVENT_REASON_SQL}) AS reason, value
FROM ({EVENT_CHANGES_SQL}) WHERE ({EVENT_REASON_SQL}) IS NOT NULL
"""

CURRENT_USERS_SQL = f"""
SELECT * FROM ({USERS_TO_SILVER_SQL})
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY _version DESC, _seq DESC) = 1
"""

ACTIVE_USERS_SQL = f"""
SELECT user_id, full_name, email, updated_at FROM ({CURRENT_USERS_SQL}) WHERE is_deleted = 0
"""

COMPACT_USER_VERSIONS_SQL = f"""
SELECT user_id, full_name, email, updated_at, _version, is_deleted, _op, _ingested_at, _seq, _partition, _topic
FROM ({CURRENT_USERS_SQL})
"""

CURRENT_EVENTS_SQL = f"""
SELECT event_id, user_id, event_type, "timestamp", metadata FROM (
    SELECT * FROM ({EVENTS_TO_SILVER_SQL})
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _version DESC, _seq DESC) = 1
) WHERE _op <> 'd'
"""

VERSION_CONFLICTS_SQL = f"""
SELECT user_id, _version, count(*) AS "rows",
       count(DISTINCT (full_name, email, updated_at, is_deleted)) AS distinct_values,
       max(_seq) AS winning_seq
FROM ({USERS_TO_SILVER_SQL})
GROUP BY user_id, _version
HAVING count(*) > 1
"""

QUARANTINE_SUMMARY_SQL = f"""
SELECT r.topic, r.reason, CAST(timezone('UTC', m."timestamp") AS DATE) AS day, count(*) AS messages
FROM ({REJECT_MESSAGES_SQL}) r
JOIN (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp"
      FROM (SELECT * FROM user_change_log UNION ALL SELECT * FROM event_change_log)) m
  USING (topic, "partition", "offset")
GROUP BY 1, 2, 3
"""

COMPACT_EVENT_VERSIONS_SQL = f"""
SELECT * FROM ({EVENTS_TO_SILVER_SQL})
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _version DESC, _seq DESC) = 1
"""

USER_HISTORY_SQL = f"""
WITH changes AS (
    SELECT user_id, _version, is_deleted, CASE WHEN is_deleted = 0 THEN full_name END AS full_name,
           CASE WHEN is_deleted = 0 THEN email END AS email
    FROM ({USERS_TO_SILVER_SQL})
    QUALIFY row_number() OVER (PARTITION BY user_id, _version ORDER BY _seq DESC) = 1
), starts AS (
    SELECT * FROM changes
    WINDOW w AS (PARTITION BY user_id ORDER BY _version)
    QUALIFY lag(_version) OVER w IS NULL OR is_deleted IS DISTINCT FROM lag(is_deleted) OVER w
         OR full_name IS DISTINCT FROM lag(full_name) OVER w OR email IS DISTINCT FROM lag(email) OVER w
)
SELECT user_id, valid_from, valid_to, full_name, email FROM (
    SELECT *, _version AS valid_from, lead(_version) OVER (PARTITION BY user_id ORDER BY _version) AS valid_to FROM starts
) WHERE is_deleted = 0
"""

EVENTS_WITH_USER_AS_OF_SQL = f"""
SELECT e.event_id, e.user_id, e.event_type, e."timestamp", h.full_name, h.email
FROM ({CURRENT_EVENTS_SQL}) e
LEFT JOIN ({USER_HISTORY_SQL}) h
  ON e.user_id = h.user_id AND epoch_ms(e."timestamp") >= h.valid_from
 AND epoch_ms(e."timestamp") < coalesce(h.valid_to, 9223372036854775807)
"""

_QUARANTINED_USERS = "(SELECT * FROM message_quarantine WHERE topic = 'postgres.public.users')"
_QUARANTINED_EVENTS = "(SELECT * FROM message_quarantine WHERE topic = 'mongo.commerce.events')"

QUARANTINE_REPLAY_SQL = f"""
WITH decoded AS (
    SELECT topic, "partition", "offset", ({USER_REASON_SQL}) IS NULL AS good
    FROM ({USER_CHANGES_SQL.replace("user_change_log", _QUARANTINED_USERS)})
    UNION ALL
    SELECT topic, "partition", "offset", ({EVENT_REASON_SQL}) IS NULL
    FROM ({EVENT_CHANGES_SQL.replace("event_change_log", _QUARANTINED_EVENTS)})
), outcomes AS (
    SELECT q.topic, q.reason, CASE WHEN d.good THEN 'accepted'
           WHEN d.good IS NULL AND q.topic IN ('postgres.public.users', 'mongo.commerce.events') THEN 'ignored'
           ELSE 'rejected' END AS outcome
    FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM message_quarantine) q
    LEFT JOIN decoded d USING (topic, "partition", "offset")
)
SELECT topic, reason, count(*) AS quarantined, count(*) FILTER (outcome = 'accepted') AS accepted,
       count(*) FILTER (outcome = 'ignored') AS ignored, count(*) FILTER (outcome = 'rejected') AS rejected
FROM outcomes GROUP BY topic, reason
"""

PAYLOAD_FIELD_PROFILE_SQL = f"""
WITH images AS (
    SELECT topic, "timestamp", json_extract(value, '$.after') AS image FROM ({USER_CHANGES_SQL})
    WHERE ({USER_REASON_SQL}) IS NULL AND json_type(value, '$.after') = 'OBJECT'
    UNION ALL
    SELECT topic, "timestamp", CAST(doc AS JSON) FROM ({EVENT_CHANGES_SQL}) WHERE ({EVENT_REASON_SQL}) IS NULL AND doc_ok
), fields AS (
    SELECT topic, "timestamp", f.key AS field,
           CASE f.type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
    FROM images, json_each(images.image) f
)
SELECT topic, field, json_type, count(*) AS messages,
       count(*) / (SELECT count(*) FROM images i WHERE i.topic = fields.topic) AS share,
       min("timestamp") AS first_at, max("timestamp") AS last_at
FROM fields GROUP BY topic, field, json_type
"""
