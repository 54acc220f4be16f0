"""Data-quality checks: not-null, uniqueness, orphans and message reconciliation.

Each check is one aggregation pass; results are small DataFrames with one row
per test, so only those rows ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.operators.decode import is_silent_drop


def not_null_checks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``column_name``, ``failures`` (null count) and ``passed``.

    All columns are counted in a single aggregate, then unpivoted.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.unpivot([], list(columns), "column_name", "failures")
    return stacked.select(
        F.col("column_name"), F.col("failures").cast("bigint").alias("failures"), (F.col("failures") == 0).alias("passed")
    )


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """The rows behind a failed not-null test."""
    return df.where(F.col(column).isNull())


def duplicate_key_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``duplicate_keys`` = number of key values held by more than one row."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") > 1).cast("bigint").alias("duplicate_keys"))
    )


def check_unique(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """One row: ``check_name``, ``duplicate_keys`` and ``passed``."""
    return duplicate_key_count(df, keys).select(
        F.lit(name).alias("check_name"), F.col("duplicate_keys"), (F.col("duplicate_keys") == 0).alias("passed")
    )


def orphan_events(counted: DataFrame, current_users: DataFrame) -> DataFrame:
    """Counted events the daily build drops: null user, unknown user, or a user whose current row is a delete.

    Events are reduced to one row per user before the join, so a hot user adds
    one row, not its whole event volume, to the join.
    """
    per_user = counted.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"), F.max("timestamp").alias("last_timestamp")
    )
    users = current_users.select("user_id", F.col("is_deleted").alias("_deleted"))
    joined = per_user.join(users, "user_id", "left")
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("no_user_id"))
        .when(F.col("_deleted").isNull(), F.lit("unknown_user"))
        .when(F.col("_deleted") == 1, F.lit("deleted_user"))
    )
    return (
        joined.select("user_id", reason.alias("reason"), "events", "last_timestamp")
        .where(F.col("reason").isNotNull())
    )


def reconcile_counts(messages: DataFrame, silver: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per topic and partition: every produced change message landed in silver or in the quarantine.

    ``produced`` counts distinct offsets of the log with a non-silent value
    (not null, not blank, not the JSON literal null); ``landed`` and
    ``rejected`` count the stored rows of silver and of the quarantine. Each
    side is reduced to one row per partition before the joins.
    """
    distinct = messages.select("topic", "partition", "offset", "value").dropDuplicates(["topic", "partition", "offset"])
    produced = distinct.groupBy("topic", "partition").agg(
        F.count_if(~is_silent_drop(F.col("value"))).cast("bigint").alias("produced")
    )
    landed = silver.groupBy(F.col("_topic").alias("topic"), F.col("_partition").alias("partition")).agg(
        F.count(F.lit(1)).alias("landed")
    )
    rejected = rejects.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("rejected"))
    out = produced.join(landed, ["topic", "partition"], "left").join(rejected, ["topic", "partition"], "left")
    landed_n = F.coalesce(F.col("landed"), F.lit(0)).cast("bigint")
    rejected_n = F.coalesce(F.col("rejected"), F.lit(0)).cast("bigint")
    missing = F.col("produced") - landed_n - rejected_n
    return out.select(
        "topic", "partition", "produced", landed_n.alias("landed"), rejected_n.alias("rejected"),
        missing.alias("missing"), (missing == 0).alias("complete"),
    )
