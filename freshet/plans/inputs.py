"""Inputs shared by the jobs: the stored tables of a table folder, decoded.

``root`` is a folder holding one ``<table>.parquet`` dataset per stored table.
Silver rows are derived from the change logs on every call; nothing is
cached between jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.time import epoch_seconds
from freshet.operators.decode import (
    classify_event_changes,
    classify_user_changes,
    decode_event_changes,
    decode_user_changes,
    distinct_activity,
)
from freshet.sources.tables import read_messages, read_table

USER_TOPIC_LOG = "user_change_log"
EVENT_TOPIC_LOG = "event_change_log"

# The days over which late arrivals are counted; the end is exclusive.
ACTIVITY_PERIOD = ("2026-01-05 00:00:00", "2026-02-04 00:00:00")


def user_log(spark: SparkSession, root: str) -> DataFrame:
    return read_messages(spark, root, USER_TOPIC_LOG)


def event_log(spark: SparkSession, root: str) -> DataFrame:
    return read_messages(spark, root, EVENT_TOPIC_LOG)


def arrived(log: DataFrame, since: str, until: str, lead_s: int = 0) -> DataFrame:
    """Messages whose arrival, floored to the second, lies in ``[since - lead_s, until]``.

    The condition is on the stored broker time, so Parquet skips row groups outside the range before any payload is
    parsed. Copies of a message carry the same time and stay together.
    """
    first, end = epoch_seconds(since) - lead_s, epoch_seconds(until) + 1
    return log.where((F.col("timestamp") >= F.timestamp_seconds(F.lit(first)))
                     & (F.col("timestamp") < F.timestamp_seconds(F.lit(end))))


def users_arrived(spark: SparkSession, root: str, since: str, until: str) -> DataFrame:
    """Silver users of the messages that arrived in a period."""
    return decode_user_changes(arrived(user_log(spark, root), since, until))


def events_arrived(spark: SparkSession, root: str, since: str, until: str, lead_s: int = 0) -> DataFrame:
    """Silver events of the messages that arrived in a period, begun ``lead_s`` seconds earlier."""
    return decode_event_changes(arrived(event_log(spark, root), since, until, lead_s))


def users_silver(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    return decode_user_changes(user_log(spark, root), strict)


def events_silver(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    return decode_event_changes(event_log(spark, root), strict)


def classified_users(spark: SparkSession, root: str) -> DataFrame:
    return classify_user_changes(user_log(spark, root))


def classified_events(spark: SparkSession, root: str) -> DataFrame:
    return classify_event_changes(event_log(spark, root))


def stored_gold(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_activity_daily")


def counted_activity(spark: SparkSession, root: str) -> DataFrame:
    """User and time of every counted event."""
    return distinct_activity(classified_events(spark, root))
