"""How users behave over time: visits, and how many of those who signed up return.

Both reduce the events to one row per user and stretch of time with a plain aggregate before anything is ordered or
joined, so a user with a large share of all events costs one partial aggregate per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshet.functions import json as J
from freshet.functions.time import floor_div, micros_to_second, utc_date, week_start
from freshet.operators.decode import MESSAGE_KEY, accepted_rows
from freshet.operators.versions import latest_by_key, user_order


def user_visits(events: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Each user's events grouped into visits: an event more than ``gap_s`` seconds after the one before opens another.

    Events in the same slot of ``gap_s`` seconds always share a visit, so they are merged first. What is ordered per user
    is then one row per slot, a number that time bounds and not the events. Events without a user or a time are left out.
    """
    slot = floor_div(F.unix_seconds("timestamp"), gap_s).cast("bigint")
    slots = events.where("user_id is not null and timestamp is not null").groupBy("user_id", slot.alias("_slot")).agg(
        F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"), F.count("*").alias("events"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"))
    by_time = Window.partitionBy("user_id").orderBy("_slot")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(by_time))
    opens = F.coalesce(pause > gap_s * 1_000_000, F.lit(True)).cast("int")
    visits = slots.withColumn("_opens", opens).withColumn("_visit", F.sum("_opens").over(by_time))
    return visits.groupBy("user_id", "_visit").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases")).drop("_visit")


def sign_ups(classified: DataFrame) -> DataFrame:
    """``user_id`` and ``signed_up_at`` of every user, from the latest change that tells when the user was created.

    ``classified`` holds user changes with ``_image``. Deleted users are included.
    """
    created = micros_to_second(J.as_int(F.col("_image"), "$.created_at"))
    rows = accepted_rows(classified.withColumn("signed_up_at", created), [*MESSAGE_KEY, "user_id", "_version", "signed_up_at"])
    return latest_by_key(rows.where("signed_up_at is not null"), ["user_id"], user_order()).select("user_id", "signed_up_at")


def weekly_retention(signed_up: DataFrame, events: DataFrame) -> DataFrame:
    """Per week of sign-up and number of ``weeks_later``: the cohort's users and how many of them had an event then.

    Weeks start on Monday, UTC. Weeks in which nobody of a cohort was active have no row.
    """
    cohorts = signed_up.select("user_id", week_start(utc_date(F.col("signed_up_at"))).alias("cohort_week"))
    weeks = events.select("user_id", week_start(utc_date(F.col("timestamp"))).alias("week")).distinct()
    later = (F.date_diff("week", "cohort_week") / 7).cast("int")
    active = cohorts.join(weeks, "user_id").where("week >= cohort_week").groupBy(
        "cohort_week", later.alias("weeks_later")).agg(F.count("*").alias("active"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count("*").alias("users"))
    return active.join(sizes, "cohort_week").select(
        "cohort_week", "weeks_later", "users", "active", (F.col("active") / F.col("users")).alias("share"))
