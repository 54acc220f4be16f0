"""Engagement jobs: visits of users, and how many of those who signed up return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.time import epoch_ts
from freshet.operators import engagement
from freshet.operators.decode import classify_user_changes
from freshet.plans import inputs
from freshet.plans.silver import CURRENT_EVENTS_SQL, JSON_INT_SQL, USER_CHANGES_SQL, USER_REASON_SQL, current_events


def user_sessions(spark: SparkSession, root: str, gap_s: int = 1800) -> DataFrame:
    """Visits of every user, to see how long users stay and which visits include a purchase.

    Events without a date, which decode as 1970-01-01 00:00:00, belong to no visit.
    """
    return engagement.user_visits(current_events(spark, root).where(F.col("timestamp") != epoch_ts()), gap_s)


def weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the users who signed up in each week, how many were active in every later week; deleted users stay counted."""
    changes = classify_user_changes(inputs.user_log(spark, root), with_image=True)
    return engagement.weekly_retention(engagement.sign_ups(changes), current_events(spark, root))


# Reference SQL (DuckDB).

USER_SESSIONS_SQL = f"""
WITH events AS (
    SELECT *, CASE WHEN "timestamp" - lag("timestamp") OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM ({CURRENT_EVENTS_SQL}) WHERE user_id IS NOT NULL AND "timestamp" <> to_timestamp(0)
    WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp", event_id)
), visits AS (
    SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY "timestamp", event_id) AS visit FROM events
)
SELECT user_id, min("timestamp") AS started_at, max("timestamp") AS ended_at, count(*) AS events,
       count(*) FILTER (event_type = 'purchase') AS purchases
FROM visits GROUP BY user_id, visit
"""

WEEKLY_RETENTION_SQL = f"""
WITH cohorts AS (
    SELECT uid AS user_id, CAST(date_trunc('week', timezone('UTC', to_timestamp(floor(created / 1000000.0)))) AS DATE) AS cohort_week
    FROM (
        SELECT *, CAST(json_extract_string(value, '$.after.created_at') AS BIGINT) AS created FROM ({USER_CHANGES_SQL})
        WHERE ({USER_REASON_SQL}) IS NULL AND json_type(value, '$.after.created_at') IN {JSON_INT_SQL}
        QUALIFY row_number() OVER (PARTITION BY uid ORDER BY ver DESC, "offset" DESC) = 1
    )
), weeks AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', "timestamp")) AS DATE) AS week FROM ({CURRENT_EVENTS_SQL})
)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_later, any_value(s.users) AS users,
       count(*) AS active, count(*) / any_value(s.users) AS share
FROM cohorts JOIN weeks USING (user_id) JOIN (SELECT cohort_week, count(*) AS users FROM cohorts GROUP BY 1) s USING (cohort_week)
WHERE week >= cohort_week GROUP BY 1, 2
"""
