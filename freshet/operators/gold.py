"""The daily activity table: per day and active user, event count and last event time.

Events are aggregated to one row per ``(date, user_id)`` *before* the join
with current users. That is valid because current users are unique on
``user_id``, and it shrinks the join input from every event to one row per
user-day. A hot user then costs one partial aggregate per map task instead of
a skewed join partition. Both sides are shuffled by user and merged; users
are never broadcast, as every build of a schedule would send them all through
the driver.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.functions.time import date_lit, epoch_date, utc_date
from freshet.operators.decode import counted_events
from freshet.operators.versions import active_users

GOLD_COLUMNS = ["date", "user_id", "full_name", "email", "total_events", "last_event_at"]


def daily_event_counts(events_silver: DataFrame) -> DataFrame:
    """Counted events per ``(date, user_id)``: ``total_events`` and ``last_event_at``."""
    return daily_totals(counted_events(events_silver))


def daily_totals(counted: DataFrame, *more: Column) -> DataFrame:
    """Rows per ``(date, user_id)`` of events already known to count, with ``more`` aggregates if given."""
    return (
        counted.groupBy(utc_date(F.col("timestamp")).alias("date"), F.col("user_id"))
        .agg(F.count(F.lit(1)).alias("total_events"), F.max("timestamp").alias("last_event_at"), *more)
    )


def join_events_to_users(daily_counts: DataFrame, users: DataFrame) -> DataFrame:
    """Inner join on ``user_id``: events of unknown or deleted users, and users without events, drop out.

    Names and emails are the user's current ones, also for past days.
    """
    return daily_counts.join(users.select("user_id", "full_name", "email").hint("merge"), "user_id", "inner")


def daily_user_activity(events_silver: DataFrame, users_silver: DataFrame) -> DataFrame:
    """Per ``(date, user_id)`` of active users: name, email, event count and last event time."""
    joined = join_events_to_users(daily_event_counts(events_silver), active_users(users_silver))
    return joined.select(*GOLD_COLUMNS)


def with_build_time(rows: DataFrame, now: Column) -> DataFrame:
    """Stamp rows of a build with its time, ``_updated_at``."""
    return rows.select(*GOLD_COLUMNS, now.alias("_updated_at"))


def high_water_mark(gold: DataFrame) -> DataFrame:
    """One row: ``mark`` = the latest stored date, 1970-01-01 when the table is empty.

    An empty ``max`` is null and would drop every row of the next build, so it
    is replaced by the epoch.
    """
    return gold.agg(F.coalesce(F.max("date"), epoch_date()).alias("mark"))


def read_mark(gold: DataFrame) -> date:
    """The high-water mark as a driver-side scalar; it must be read before the build writes."""
    return high_water_mark(gold).first()["mark"]


def events_since_high_water(events_silver: DataFrame, mark: date | Column, date_column: str = "event_date") -> DataFrame:
    """Events whose day is on or after the mark, inclusive.

    Filtering on the stored partition column ``event_date`` lets Parquet prune
    whole day folders.
    """
    mark_col = date_lit(mark) if isinstance(mark, date) else mark
    return events_silver.where(F.col(date_column) >= mark_col)


def events_in_range(events_silver: DataFrame, start: date, end: date, date_column: str = "event_date") -> DataFrame:
    """Events whose day lies in ``[start, end]``."""
    return events_silver.where(F.col(date_column).between(date_lit(start), date_lit(end)))


def due_ranges(stored: DataFrame, rebuilt: DataFrame, late_per_day: DataFrame) -> DataFrame:
    """The fewest date ranges to recompute so that ``stored``, the current rows, gets every row of ``rebuilt``.

    A day is due if one of its rebuilt rows is missing from the stored table or differs there. Each range is a run of days
    that are all due: ``start_date`` and ``end_date`` (inclusive), ``days``, ``stale_rows``, and ``late_events``, the ``late`` of
    ``late_per_day``. Rows that are only stored make no day due, since recomputing removes none.
    """
    values = F.struct(*GOLD_COLUMNS[2:])
    held = stored.select("date", "user_id", values.alias("held"))
    stale = rebuilt.select("date", "user_id", values.alias("now")).join(held, ["date", "user_id"], "left").where(
        F.col("held").isNull() | ~F.col("now").eqNullSafe(F.col("held")))
    days = stale.groupBy("date").agg(F.count("*").alias("stale_rows")).join(late_per_day, "date", "left")
    # Days that follow each other lie equally far from their number in the order of all due days.
    run = F.date_sub("date", F.row_number().over(Window.orderBy("date")))
    return days.withColumn("run", run).groupBy("run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").alias("days"),
        F.sum("stale_rows").alias("stale_rows"), F.coalesce(F.sum("late"), F.lit(0)).alias("late_events")).drop("run")
