"""Dashboard panels and manual checks over silver and gold.

Counts are plain grouped aggregates (partial aggregation happens map-side).
Top-k reads end in ``orderBy(...).limit(k)``, which Spark plans as a
``TakeOrderedAndProject``: each task keeps its own k best rows and only those
reach the final merge. Orders always end with the remaining key columns, so
ties resolve the same way on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.functions.time import floor_to_minute, utc_date

SUMMARY_COLUMNS = ["date", "user_id", "full_name", "email", "total_events", "last_event_at"]


def filter_time_range(df: DataFrame, column: str, start: Column, end: Column) -> DataFrame:
    """Rows whose ``column`` lies in ``[start, end]``, both ends inclusive."""
    return df.where(F.col(column).between(start, end))


def filter_trailing(df: DataFrame, column: str, now: Column, seconds: int) -> DataFrame:
    """Rows whose ``column`` lies in ``[now - seconds, now]``."""
    return df.where(F.col(column).between(now - F.make_dt_interval(secs=F.lit(seconds)), now))


def per_minute(df: DataFrame, column: str, count_name: str) -> DataFrame:
    """Rows per start of minute of ``column``, ordered; minutes without rows are absent."""
    return (
        df.groupBy(floor_to_minute(F.col(column)).alias("time"))
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy("time")
    )


def per_day(df: DataFrame, column: str, day_name: str, count_name: str) -> DataFrame:
    """Rows per calendar day (UTC) of ``column``."""
    return df.groupBy(utc_date(F.col(column)).alias(day_name)).agg(F.count(F.lit(1)).alias(count_name))


def row_count(df: DataFrame, name: str) -> DataFrame:
    """One row: ``layer`` = name, ``row_count`` = raw number of rows, no version resolution."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("layer"), "row_count")


def layer_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Labelled raw row counts of several tables, one row each."""
    parts = [row_count(df, name) for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def global_count(df: DataFrame, name: str) -> DataFrame:
    """One row with the number of rows of ``df``, also when it is 0."""
    return df.agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, order: Sequence[Column], k: int, columns: Sequence[str]) -> DataFrame:
    """The first ``k`` rows in ``order``."""
    return df.orderBy(*order).limit(k).select(*columns)


def ranked_top_k(df: DataFrame, order: Sequence[Column], k: int, columns: Sequence[str]) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k. The ranking window only sees the k rows."""
    best = df.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *columns)


def activity_summary(gold_current: DataFrame, n: int = 50) -> DataFrame:
    """Newest and busiest day-user rows: date desc, total_events desc, then user_id."""
    order = [F.col("date").desc(), F.col("total_events").desc(), F.col("user_id").asc()]
    return top_k(gold_current, order, n, SUMMARY_COLUMNS)


def busiest_user_days(gold_current: DataFrame, n: int = 5) -> DataFrame:
    """Day-user rows with the most events: total_events desc, then date and user_id."""
    order = [F.col("total_events").desc(), F.col("date").asc(), F.col("user_id").asc()]
    return top_k(gold_current, order, n, SUMMARY_COLUMNS)


def gold_preview(gold_current: DataFrame, n: int = 10, newest: bool = True) -> DataFrame:
    """First rows by date (newest first unless ``newest`` is false), then user_id."""
    by_date = F.col("date").desc() if newest else F.col("date").asc()
    return top_k(gold_current, [by_date, F.col("user_id").asc()], n, SUMMARY_COLUMNS)


def list_activity(gold_current: DataFrame) -> DataFrame:
    """Every current row, ordered by user then date."""
    return gold_current.select(*SUMMARY_COLUMNS).orderBy("user_id", "date")


def latest_events(events_silver: DataFrame, n: int = 20) -> DataFrame:
    """The most recent events by event time; ties by event_id, partition and offset."""
    order = [F.col("timestamp").desc(), F.col("event_id").asc(), F.col("_partition").asc(), F.col("_seq").asc()]
    return ranked_top_k(events_silver, order, n, ["user_id", "event_type", "timestamp", "event_id"])


def change_counts_by_op(silver: DataFrame, arrival_column: str = "_ingested_at") -> DataFrame:
    """Accepted change messages per topic, arrival day and operation."""
    return silver.groupBy(
        F.col("_topic").alias("topic"), utc_date(F.col(arrival_column)).alias("day"), F.col("_op").alias("op")
    ).agg(F.count(F.lit(1)).alias("messages"))


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Per topic: ``reread`` (partition-offset pairs read more than once) and ``replayed``
    (distinct messages whose key and value repeat those of a lower offset in the same partition).

    Both are grouped counts. A replay is found by grouping distinct messages on their key and value: every message of a
    group but the one at the lowest offset repeats an earlier one. A digest stands for both, so payloads aren't shuffled.
    Keys compare as in SQL: a message without a key repeats nothing.
    """
    digest = F.unhex(F.sha2(F.concat(F.sha2("key", 256), F.col("value")), 256))
    per_offset = messages.select("topic", "partition", "offset", digest.alias("digest")).groupBy(
        "topic", "partition", "offset").agg(F.count(F.lit(1)).alias("_copies"), F.first("digest").alias("digest"))
    reread = per_offset.groupBy("topic").agg(F.count_if(F.col("_copies") > 1).cast("bigint").alias("reread"))
    replayed = (
        per_offset.where(F.col("digest").isNotNull())
        .groupBy("topic", "partition", "digest")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("topic")
        .agg(F.sum(F.col("_n") - 1).cast("bigint").alias("replayed"))
    )
    return reread.join(replayed, "topic", "left").select(
        "topic", "reread", F.coalesce(F.col("replayed"), F.lit(0)).cast("bigint").alias("replayed")
    )


def late_arrivals_per_day(events: DataFrame) -> DataFrame:
    """Per event day: events, those ingested on a later day, and their share."""
    day = utc_date(F.col("timestamp"))
    late = utc_date(F.col("_ingested_at")) > day
    return (
        events.groupBy(day.alias("date"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(late).cast("bigint").alias("late"))
        .select("date", "events", "late", (F.col("late") / F.col("events")).alias("late_share"))
    )


def replay_messages(messages: DataFrame, from_offset: int, limit: int) -> DataFrame:
    """Bounded replay of a topic from ``from_offset``, in partition and offset order, with keys.

    The places of the first ``limit`` messages are found first, so only their payloads are moved.
    """
    place = ["topic", "partition", "offset"]
    first = (
        messages.where(F.col("offset") >= F.lit(from_offset)).select(*place).distinct()
        .orderBy("partition", "offset", "topic")
        .limit(limit)
    )
    return (
        messages.join(F.broadcast(first), place, "left_semi")
        .dropDuplicates(place)
        .orderBy("partition", "offset", "topic")
        .select("key", "value", "partition", "offset", "timestamp")
    )
