"""Latest-version reads over append-only versioned tables.

A versioned table never changes a row in place: an upsert appends a newer
version and a delete appends a marker. Readers keep, per key, the row with the
greatest version. ``row_number() == 1`` over a window lets Spark plan a partial
``WindowGroupLimit`` before the shuffle, so a key with many versions is cut to
one row per map task before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def user_order() -> tuple[Column, ...]:
    """Version order of user rows: ``_version``, then the message offset, greatest first."""
    return (F.col("_version").desc(), F.col("_seq").desc())


def latest_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The whole row with the greatest ``order_by`` per key (descending columns come first)."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def last_write_wins(df: DataFrame, keys: Sequence[str], seq: Sequence[str]) -> DataFrame:
    """Latest arrival per key when there is no version: the greatest ``seq`` columns win."""
    return latest_by_key(df, keys, [F.col(c).desc() for c in seq])


def current_users(users_silver: DataFrame) -> DataFrame:
    """Current row of every user, delete markers included: greatest ``(_version, _seq)``."""
    return latest_by_key(users_silver, ["user_id"], user_order())


def active_users(users_silver: DataFrame) -> DataFrame:
    """Current users that are not deleted. The delete filter runs after choosing the
    latest version; filtering first would bring deleted users back."""
    return (
        current_users(users_silver)
        .where(F.col("is_deleted") == 0)
        .select("user_id", "full_name", "email", "updated_at")
    )


def list_users(users_silver: DataFrame, include_deleted: bool = False) -> DataFrame:
    """Current users ordered by id, with or without delete markers."""
    current = current_users(users_silver)
    if not include_deleted:
        current = current.where(F.col("is_deleted") == 0)
    return current.select("user_id", "full_name", "email", "updated_at", "is_deleted").orderBy("user_id")


GOLD_KEY = ["date", "user_id"]
def gold_order() -> tuple[Column, ...]:
    """Version order of daily activity rows: ``_updated_at``, then the greatest values, nulls lowest."""
    return tuple(
        F.col(c).desc_nulls_last() for c in ("_updated_at", "total_events", "last_event_at", "full_name", "email")
    )


def current_gold(gold: DataFrame) -> DataFrame:
    """Latest stored version per ``(date, user_id)`` of the daily activity table.

    Versions with equal ``_updated_at`` (a build that ran twice) fall back to
    the greatest values, nulls lowest, so the choice is deterministic.
    """
    return latest_by_key(gold, GOLD_KEY, gold_order())


def event_order() -> tuple[Column, ...]:
    return (F.col("_version").desc(), F.col("_seq").desc())


def current_events(events_silver: DataFrame) -> DataFrame:
    """One row per event document, honouring updates, deletes and re-snapshots."""
    return (
        latest_by_key(events_silver, ["event_id"], event_order())
        .where(F.col("_op") != "d")
        .select("event_id", "user_id", "event_type", "timestamp", "metadata")
    )


def compact_versions(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Drop superseded versions, keeping delete markers so a replayed old change cannot revive a key."""
    return latest_by_key(df, keys, order_by)


def version_conflicts(users_silver: DataFrame) -> DataFrame:
    """User changes that share one version number, where only the offset decides the winner."""
    return (
        users_silver.groupBy("user_id", "_version")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(
                F.struct("full_name", "email", "updated_at", "is_deleted")
            ).alias("distinct_values"),
            F.max("_seq").alias("winning_seq"),
        )
        .where(F.col("rows") > 1)
    )


def user_history(users_silver: DataFrame) -> DataFrame:
    """Periods in which a live user's name and email stayed the same, by change version.

    Of changes that share a version the last offset counts. A period runs from the change that starts it to the one
    that ends it, exclusive; ``valid_to`` is null for the current one. A delete ends a period, and a later insert
    starts another even with equal values.
    """
    by_version = Window.partitionBy("user_id").orderBy("_version")
    state = F.struct("is_deleted", "full_name", "email")
    changes = latest_by_key(users_silver, ["user_id", "_version"], [F.col("_seq").desc()]).select(
        "user_id", "_version", "is_deleted",
        F.when(F.col("is_deleted") == 0, F.col("full_name")).alias("full_name"),
        F.when(F.col("is_deleted") == 0, F.col("email")).alias("email"))
    before = F.lag(state).over(by_version)
    starts = changes.withColumn("_before", before).where(F.col("_before").isNull() | (~F.col("_before").eqNullSafe(state)))
    return (
        starts.withColumn("valid_to", F.lead("_version").over(by_version))
        .where(F.col("is_deleted") == 0)
        .select("user_id", F.col("_version").alias("valid_from"), "valid_to", "full_name", "email")
    )
