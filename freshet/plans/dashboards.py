"""Dashboard panels, alert queries and the operator's manual checks, as jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.time import ts_lit
from freshet.operators import reports
from freshet.operators.alerts import gold_staleness
from freshet.operators.decode import counted_events
from freshet.operators.versions import active_users as resolve_active, current_gold, list_users as resolve_list
from freshet.plans import inputs
from freshet.plans.gold import CURRENT_GOLD_SQL
from freshet.plans.silver import (
    ACTIVE_USERS_SQL,
    CURRENT_USERS_SQL,
    EVENTS_TO_SILVER_SQL,
    USERS_TO_SILVER_SQL,
)


def active_users(spark: SparkSession, root: str) -> DataFrame:
    """Current, not deleted users, with the name, email and update time of their latest version."""
    return resolve_active(inputs.users_silver(spark, root))


def list_users(spark: SparkSession, root: str, include_deleted: bool = True) -> DataFrame:
    """Current row of every user ordered by id, delete markers included unless asked otherwise."""
    return resolve_list(inputs.users_silver(spark, root), include_deleted)


def active_user_count(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard panel: the number of active users."""
    return reports.global_count(active_users(spark, root), "active_users")


def layer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw stored row counts of silver users, silver events and gold, all versions."""
    return reports.layer_counts(
        {
            "users_silver": inputs.users_silver(spark, root),
            "events_silver": inputs.events_silver(spark, root),
            "gold": inputs.stored_gold(spark, root),
        }
    )


def events_per_minute(spark: SparkSession, root: str, start: str = "2026-01-14 09:00:00",
                      end: str = "2026-01-14 15:00:00") -> DataFrame:
    """Dashboard panel: silver event rows ingested per minute within ``[start, end]``."""
    events = reports.filter_time_range(inputs.events_arrived(spark, root, start, end), "_ingested_at", ts_lit(start), ts_lit(end))
    return reports.per_minute(events, "_ingested_at", "events_per_minute")


def users_per_minute(spark: SparkSession, root: str, start: str = "2026-01-05 00:00:00",
                     end: str = "2026-01-05 06:00:00") -> DataFrame:
    """Dashboard panel: silver user change rows ingested per minute, every version counted."""
    users = reports.filter_time_range(inputs.users_arrived(spark, root, start, end), "_ingested_at", ts_lit(start), ts_lit(end))
    return reports.per_minute(users, "_ingested_at", "users_per_minute")


def events_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Silver event rows per calendar day of the event time."""
    return reports.per_day(inputs.events_silver(spark, root), "timestamp", "d", "events")


def recent_event_count(spark: SparkSession, root: str, now: str = "2026-01-14 12:00:00") -> DataFrame:
    """Alert query: silver event rows ingested in the minute up to ``now``; 0 when none."""
    recent = reports.filter_trailing(inputs.events_arrived(spark, root, now, now, 60), "_ingested_at", ts_lit(now), 60)
    return reports.global_count(recent, "value")


def latest_events(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The most recent silver events by event time, ranked."""
    return reports.latest_events(inputs.events_silver(spark, root), n)


def late_arrivals_per_day(spark: SparkSession, root: str, start: str = inputs.ACTIVITY_PERIOD[0],
                          end: str = inputs.ACTIVITY_PERIOD[1]) -> DataFrame:
    """Per event day in ``[start, end)``: counted inserts and updates, and how many arrived a day or more late."""
    events = counted_events(inputs.events_silver(spark, root)).where(
        F.col("_op").isin("c", "u") & (F.col("timestamp") >= ts_lit(start)) & (F.col("timestamp") < ts_lit(end))
    )
    return reports.late_arrivals_per_day(events)


def change_counts_by_op(spark: SparkSession, root: str) -> DataFrame:
    """Accepted change messages of both logs per topic, arrival day and operation."""
    columns = ["_topic", "_ingested_at", "_op"]
    silver = inputs.users_silver(spark, root).select(*columns).unionByName(
        inputs.events_silver(spark, root).select(*columns)
    )
    return reports.change_counts_by_op(silver)


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Redelivery in both logs: messages read twice and changes resent at a new offset."""
    return reports.duplicate_deliveries(inputs.user_log(spark, root).unionByName(inputs.event_log(spark, root)))


def replay_messages(spark: SparkSession, root: str, from_offset: int = 100, limit: int = 500) -> DataFrame:
    """Bounded replay of the event topic from an offset, in partition and offset order."""
    return reports.replay_messages(inputs.event_log(spark, root), from_offset, limit)


def activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard table: the fifty newest and busiest day-user rows."""
    return reports.activity_summary(current_gold(inputs.stored_gold(spark, root)))


def busiest_user_days(spark: SparkSession, root: str) -> DataFrame:
    """The five day-user rows with the most events."""
    return reports.busiest_user_days(current_gold(inputs.stored_gold(spark, root)))


def gold_preview(spark: SparkSession, root: str, newest: bool = True) -> DataFrame:
    """Preview of the daily activity table: ten rows by date, then user."""
    return reports.gold_preview(current_gold(inputs.stored_gold(spark, root)), newest=newest)


def list_activity(spark: SparkSession, root: str) -> DataFrame:
    """All current daily activity rows ordered by user and date."""
    return reports.list_activity(current_gold(inputs.stored_gold(spark, root)))


def gold_staleness_hours(spark: SparkSession, root: str, now: str = "2026-01-26 12:00:00") -> DataFrame:
    """Alert query: hour boundaries from the newest event of the daily activity table to ``now``."""
    return gold_staleness(current_gold(inputs.stored_gold(spark, root)), ts_lit(now))


# Reference SQL (DuckDB) over views named after the stored tables.

def _utc(text: str) -> str:
    return f"TIMESTAMPTZ '{text}+00'"


def _day(column: str) -> str:
    return f"CAST(timezone('UTC', {column}) AS DATE)"


ACTIVE_USERS_QUERY_SQL = ACTIVE_USERS_SQL

LIST_USERS_SQL = f"""
SELECT user_id, full_name, email, updated_at, is_deleted FROM ({CURRENT_USERS_SQL}) ORDER BY user_id
"""

ACTIVE_USER_COUNT_SQL = f"SELECT count(*) AS active_users FROM ({ACTIVE_USERS_SQL})"

LAYER_COUNTS_SQL = f"""
SELECT 'users_silver' AS layer, count(*) AS row_count FROM ({USERS_TO_SILVER_SQL})
UNION ALL SELECT 'events_silver', count(*) FROM ({EVENTS_TO_SILVER_SQL})
UNION ALL SELECT 'gold', count(*) FROM user_activity_daily
"""

EVENTS_PER_MINUTE_SQL = f"""
SELECT date_trunc('minute', _ingested_at) AS time, count(*) AS events_per_minute FROM ({EVENTS_TO_SILVER_SQL})
WHERE _ingested_at BETWEEN {_utc('2026-01-14 09:00:00')} AND {_utc('2026-01-14 15:00:00')}
GROUP BY 1 ORDER BY 1
"""

USERS_PER_MINUTE_SQL = f"""
SELECT date_trunc('minute', _ingested_at) AS time, count(*) AS users_per_minute FROM ({USERS_TO_SILVER_SQL})
WHERE _ingested_at BETWEEN {_utc('2026-01-05 00:00:00')} AND {_utc('2026-01-05 06:00:00')}
GROUP BY 1 ORDER BY 1
"""

EVENTS_PER_DAY_SQL = f"""
SELECT {_day('"timestamp"')} AS d, count(*) AS events FROM ({EVENTS_TO_SILVER_SQL}) GROUP BY 1
"""

RECENT_EVENT_COUNT_SQL = f"""
SELECT count(*) AS value FROM ({EVENTS_TO_SILVER_SQL})
WHERE _ingested_at BETWEEN {_utc('2026-01-14 12:00:00')} - INTERVAL 60 SECOND AND {_utc('2026-01-14 12:00:00')}
"""

LATEST_EVENTS_SQL = f"""
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, event_id, _partition, _seq) AS INTEGER) AS rank,
           user_id, event_type, "timestamp", event_id
    FROM ({EVENTS_TO_SILVER_SQL})
) WHERE rank <= 20
"""

LATE_ARRIVALS_PER_DAY_SQL = f"""
SELECT date, events, late, late / events AS late_share FROM (
    SELECT {_day('"timestamp"')} AS date, count(*) AS events,
           count(*) FILTER (WHERE {_day('_ingested_at')} > {_day('"timestamp"')}) AS late
    FROM ({EVENTS_TO_SILVER_SQL})
    WHERE _op IN ('c', 'u') AND user_id IS NOT NULL
      AND "timestamp" >= {_utc('2026-01-05 00:00:00')} AND "timestamp" < {_utc('2026-02-04 00:00:00')}
    GROUP BY 1
)
"""

CHANGE_COUNTS_BY_OP_SQL = f"""
SELECT _topic AS topic, {_day('_ingested_at')} AS day, _op AS op, count(*) AS messages FROM (
    SELECT _topic, _ingested_at, _op FROM ({USERS_TO_SILVER_SQL})
    UNION ALL SELECT _topic, _ingested_at, _op FROM ({EVENTS_TO_SILVER_SQL})
) GROUP BY 1, 2, 3
"""

DUPLICATE_DELIVERIES_SQL = """
WITH m AS (SELECT * FROM user_change_log UNION ALL SELECT * FROM event_change_log),
     per AS (SELECT topic, "partition", "offset", count(*) AS copies, any_value(key) AS key, any_value(value) AS value
             FROM m GROUP BY 1, 2, 3),
     later AS (SELECT p.topic, count(*) AS replayed FROM per p
               WHERE p.value IS NOT NULL AND EXISTS (
                   SELECT 1 FROM per q WHERE q.topic = p.topic AND q."partition" = p."partition"
                     AND q."offset" < p."offset" AND q.key = p.key AND q.value = p.value)
               GROUP BY 1)
SELECT t.topic, t.reread, coalesce(later.replayed, 0) AS replayed
FROM (SELECT topic, count(*) FILTER (WHERE copies > 1) AS reread FROM per GROUP BY 1) t
LEFT JOIN later USING (topic)
"""

REPLAY_MESSAGES_SQL = """
SELECT key, value, "partition", "offset", "timestamp"
FROM (SELECT DISTINCT ON ("partition", "offset") * FROM event_change_log)
WHERE "offset" >= 100 ORDER BY "partition", "offset" LIMIT 500
"""

_SUMMARY = "date, user_id, full_name, email, total_events, last_event_at"

ACTIVITY_SUMMARY_SQL = f"""
SELECT {_SUMMARY} FROM ({CURRENT_GOLD_SQL}) ORDER BY date DESC, total_events DESC, user_id LIMIT 50
"""

BUSIEST_USER_DAYS_SQL = f"""
SELECT {_SUMMARY} FROM ({CURRENT_GOLD_SQL}) ORDER BY total_events DESC, date, user_id LIMIT 5
"""

GOLD_PREVIEW_SQL = f"""
SELECT {_SUMMARY} FROM ({CURRENT_GOLD_SQL}) ORDER BY date DESC, user_id LIMIT 10
"""

LIST_ACTIVITY_SQL = f"""
SELECT {_SUMMARY} FROM ({CURRENT_GOLD_SQL}) ORDER BY user_id, date
"""


def staleness_hours_sql(latest: str, at: str) -> str:
    """Hour boundaries from ``latest`` (the epoch when null) to ``at``."""
    return (
        f"CAST((epoch(date_trunc('hour', {at})) - "
        f"epoch(date_trunc('hour', coalesce({latest}, TIMESTAMPTZ '1970-01-01 00:00:00+00')))) / 3600 AS BIGINT)"
    )


GOLD_STALENESS_HOURS_SQL = f"""
SELECT {staleness_hours_sql('max(last_event_at)', _utc('2026-01-26 12:00:00'))} AS value FROM ({CURRENT_GOLD_SQL})
"""
