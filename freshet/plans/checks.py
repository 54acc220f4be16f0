"""Data-quality jobs: not-null and uniqueness tests, orphans, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.operators.decode import COUNTED_OPS, staged_events
from freshet.operators.quality import (
    check_unique as unique_check,
    not_null_checks,
    null_rows as rows_with_null,
    orphan_events as find_orphans,
    reconcile_counts as reconcile,
)
from freshet.operators.versions import active_users, current_gold, current_users
from freshet.plans import inputs
from freshet.plans.silver import ingest_events, ingest_users
from freshet.session import new_run_dir
from freshet.sources.schemas import REJECTS, SILVER_EVENTS, SILVER_USERS
from freshet.sources.tables import scan_table
from freshet.plans.dashboards import ACTIVE_USERS_SQL
from freshet.plans.gold import CURRENT_GOLD_SQL
from freshet.plans.silver import (
    CURRENT_USERS_SQL,
    EVENT_CHANGES_SQL,
    EVENT_REASON_SQL,
    EVENTS_TO_SILVER_SQL,
    JSON_INT_SQL,
    USER_CHANGES_SQL,
    USER_REASON_SQL,
    REJECT_MESSAGES_SQL,
    USERS_TO_SILVER_SQL,
)

GOLD_NOT_NULL = ["date", "user_id", "full_name", "email", "total_events", "last_event_at"]
USERS_NOT_NULL = ["user_id", "full_name", "email"]
EVENTS_NOT_NULL = ["user_id", "event_type", "timestamp"]


def check_gold_not_null(spark: SparkSession, root: str) -> DataFrame:
    """The six not-null tests of the daily build, over the current daily activity rows."""
    return not_null_checks(current_gold(inputs.stored_gold(spark, root)), GOLD_NOT_NULL)


def check_staging_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Not-null tests on staged users and events, decoded strictly so missing fields stay null."""
    users = active_users(inputs.users_silver(spark, root, strict=True))
    events = staged_events(inputs.events_silver(spark, root, strict=True).where(F.col("_op").isin(*COUNTED_OPS)))
    return not_null_checks(users, USERS_NOT_NULL).select(F.lit("users").alias("model"), "*").unionByName(
        not_null_checks(events, EVENTS_NOT_NULL).select(F.lit("events").alias("model"), "*")
    )


def null_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current daily activity rows without a name: the rows behind a failed not-null test."""
    return rows_with_null(current_gold(inputs.stored_gold(spark, root)), "full_name")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Uniqueness of resolved tables: current users, active emails, current gold, counted events."""
    users = inputs.users_silver(spark, root)
    active = active_users(users)
    emails = active.where(F.col("email").isNotNull() & (F.col("email") != ""))
    counted = inputs.events_silver(spark, root).where(F.col("_op").isin(*COUNTED_OPS))
    checks = [
        unique_check(current_users(users), ["user_id"], "users_current"),
        unique_check(emails, ["email"], "active_emails"),
        unique_check(current_gold(inputs.stored_gold(spark, root)), ["date", "user_id"], "gold_current"),
        unique_check(counted, ["event_id"], "events_counted"),
    ]
    out = checks[0]
    for check in checks[1:]:
        out = out.unionByName(check)
    return out


def orphan_events(spark: SparkSession, root: str) -> DataFrame:
    """Counted events that the daily build drops, per user, with the reason."""
    counted = inputs.events_silver(spark, root).where(F.col("_op").isin(*COUNTED_OPS))
    return find_orphans(counted, current_users(inputs.users_silver(spark, root)))


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Ingest both logs into a fresh silver and quarantine, then check every produced message landed."""
    run = new_run_dir(spark, "reconcile_counts")
    ingest_users(inputs.user_log(spark, root), f"{run}/users_silver", f"{run}/quarantine")
    ingest_events(inputs.event_log(spark, root), f"{run}/events_silver", f"{run}/quarantine")
    silver = scan_table(spark, f"{run}/users_silver", SILVER_USERS).select("_topic", "_partition").unionByName(
        scan_table(spark, f"{run}/events_silver", SILVER_EVENTS).select("_topic", "_partition")
    )
    rejects = scan_table(spark, f"{run}/quarantine", REJECTS)
    messages = inputs.user_log(spark, root).unionByName(inputs.event_log(spark, root))
    return reconcile(messages, silver, rejects)



# Reference SQL (DuckDB) over views named after the stored tables.

def not_null_sql(source: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS failures, "
        f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM ({source})"
        for c in columns
    )


CHECK_GOLD_NOT_NULL_SQL = not_null_sql(CURRENT_GOLD_SQL, GOLD_NOT_NULL)

NULL_ROWS_SQL = f"SELECT * FROM ({CURRENT_GOLD_SQL}) WHERE full_name IS NULL"


def _duplicates(name: str, source: str, keys: str) -> str:
    return (
        f"SELECT '{name}' AS check_name, count(*) AS duplicate_keys, count(*) = 0 AS passed "
        f"FROM (SELECT {keys} FROM ({source}) GROUP BY {keys} HAVING count(*) > 1)"
    )


CHECK_UNIQUE_SQL = " UNION ALL ".join([
    _duplicates("users_current", CURRENT_USERS_SQL, "user_id"),
    _duplicates("active_emails", f"SELECT * FROM ({ACTIVE_USERS_SQL}) WHERE email IS NOT NULL AND email <> ''", "email"),
    _duplicates("gold_current", CURRENT_GOLD_SQL, "date, user_id"),
    _duplicates("events_counted", f"SELECT * FROM ({EVENTS_TO_SILVER_SQL}) WHERE _op IN ('r', 'c', 'u')", "event_id"),
])

ORPHAN_EVENTS_SQL = f"""
SELECT e.user_id,
       CASE WHEN e.user_id IS NULL THEN 'no_user_id' WHEN u.user_id IS NULL THEN 'unknown_user' ELSE 'deleted_user' END AS reason,
       count(*) AS events, max(e."timestamp") AS last_timestamp
FROM (SELECT * FROM ({EVENTS_TO_SILVER_SQL}) WHERE _op IN ('r', 'c', 'u')) e
LEFT JOIN ({CURRENT_USERS_SQL}) u ON e.user_id = u.user_id
WHERE e.user_id IS NULL OR u.user_id IS NULL OR u.is_deleted = 1
GROUP BY 1, 2
"""

RECONCILE_COUNTS_SQL = f"""
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM (
               SELECT * FROM user_change_log UNION ALL SELECT * FROM event_change_log)),
     produced AS (SELECT topic, "partition",
                         count(*) FILTER (WHERE value IS NOT NULL AND NOT regexp_matches(value, '^\\s*$')
                                          AND NOT regexp_matches(value, '^\\s*null\\s*$')) AS produced
                  FROM m GROUP BY 1, 2),
     landed AS (SELECT _topic AS topic, _partition AS "partition", count(*) AS landed FROM (
                    SELECT _topic, _partition FROM ({USERS_TO_SILVER_SQL})
                    UNION ALL SELECT _topic, _partition FROM ({EVENTS_TO_SILVER_SQL})) GROUP BY 1, 2),
     rejected AS (SELECT topic, "partition", count(*) AS rejected FROM ({REJECT_MESSAGES_SQL}) GROUP BY 1, 2)
SELECT p.topic, p."partition", p.produced, coalesce(l.landed, 0) AS landed, coalesce(r.rejected, 0) AS rejected,
       p.produced - coalesce(l.landed, 0) - coalesce(r.rejected, 0) AS missing,
       p.produced - coalesce(l.landed, 0) - coalesce(r.rejected, 0) = 0 AS complete
FROM produced p LEFT JOIN landed l USING (topic, "partition") LEFT JOIN rejected r USING (topic, "partition")
"""

# Strict decoding: missing names, emails, event types and event times stay null.
CHECK_STAGING_NOT_NULL_SQL = f"""
WITH u AS (
    SELECT uid AS user_id, json_extract_string(value, '$.after.full_name') AS full_name,
           json_extract_string(value, '$.after.email') AS email, op
    FROM ({USER_CHANGES_SQL}) WHERE ({USER_REASON_SQL}) IS NULL
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY ver DESC, "offset" DESC) = 1
),
active AS (SELECT * FROM u WHERE op <> 'd'),
e AS (
    SELECT CASE WHEN doc_ok AND json_type(doc, '$.user_id') IN {JSON_INT_SQL}
                THEN CAST(json_extract_string(doc, '$.user_id') AS BIGINT) END AS user_id,
           CASE WHEN doc_ok THEN json_extract_string(doc, '$.event_type') END AS event_type,
           CASE WHEN doc_ok AND json_type(doc, '$.ts."$date"') IN {JSON_INT_SQL}
                THEN to_timestamp(floor(CAST(json_extract_string(doc, '$.ts."$date"') AS BIGINT) / 1000.0)) END AS ts
    FROM ({EVENT_CHANGES_SQL}) WHERE ({EVENT_REASON_SQL}) IS NULL AND op IN ('r', 'c', 'u')
),
counts AS (
    SELECT 'users' AS model, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS failures FROM active
    UNION ALL SELECT 'users', 'full_name', count(*) FILTER (WHERE full_name IS NULL) FROM active
    UNION ALL SELECT 'users', 'email', count(*) FILTER (WHERE email IS NULL) FROM active
    UNION ALL SELECT 'events', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM e
    UNION ALL SELECT 'events', 'event_type', count(*) FILTER (WHERE event_type IS NULL) FROM e
    UNION ALL SELECT 'events', 'timestamp', count(*) FILTER (WHERE ts IS NULL) FROM e
)
SELECT model, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM counts
"""
