"""Repairs of stored user data: changes that a connector lost, and names that deletes leave behind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.functions.time import epoch_seconds, epoch_ts, floor_to_second, ts_lit
from freshet.operators.versions import current_users, latest_by_key
from freshet.sources.schemas import SILVER_USERS

# The ``_topic`` of silver rows that come from an export of the source table.
EXPORT = "export"


def missing_versions(users_silver: DataFrame, export: DataFrame, taken_at: str) -> DataFrame:
    """Silver rows to append so that every user is as in a full export taken at ``taken_at``.

    A user whose current silver row is newer than the export stays as it is. Others get the export's values, or a delete
    marker if the export lacks them, unless silver holds just that. The new rows carry the export's time as their version,
    so any later change still wins, and a second repair finds nothing to do. If the export holds a user several times, the
    row updated last counts.
    """
    text = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("full_name", "email")]
    updated = F.coalesce(floor_to_second(F.col("updated_at")), epoch_ts()).alias("updated_at")
    newest = [F.col(c).desc_nulls_last() for c in ("updated_at", "full_name", "email")]
    exported = latest_by_key(export.where("user_id is not null"), ["user_id"], newest).select(
        "user_id", F.struct(*text, updated, F.lit(0).alias("is_deleted")).alias("_exported"))
    held = current_users(users_silver).select(
        "user_id", F.struct("full_name", "email", "updated_at", "is_deleted").alias("_held"), "_version", "_seq")
    deleted = F.struct(F.lit("").alias("full_name"), F.lit("").alias("email"), epoch_ts().alias("updated_at"),
                       F.lit(1).alias("is_deleted"))
    version = F.lit(epoch_seconds(taken_at) * 1000)
    rows = held.join(exported, "user_id", "full_outer").withColumn("_due", F.coalesce("_exported", deleted)).where(
        (F.col("_version").isNull() | (F.col("_version") <= version)) & ~F.col("_due").eqNullSafe(F.col("_held")))
    return rows.select(
        "user_id", "_due.*", version.alias("_version"), F.when(F.col("_due.is_deleted") == 1, "d").otherwise("r").alias("_op"),
        ts_lit(taken_at).alias("_ingested_at"), F.coalesce(F.col("_seq") + 1, F.lit(0)).alias("_seq"),
        F.lit(None).cast("int").alias("_partition"), F.lit(EXPORT).alias("_topic")).select(SILVER_USERS.fieldNames())


def deleted_users(users_silver: DataFrame) -> DataFrame:
    """``user_id`` of every user whose current row is a delete marker, and its version as ``deleted_at``."""
    return current_users(users_silver).where("is_deleted = 1").select("user_id", F.col("_version").alias("deleted_at"))


def named_rows(table: DataFrame, name: str) -> DataFrame:
    """Rows per user that hold a name or an email, as column ``name``. White space counts as text."""
    return table.where("full_name <> '' or email <> ''").groupBy("user_id").agg(F.count("*").alias(name))


def without_names(table: DataFrame, users: DataFrame) -> DataFrame:
    """The same rows, with the name and email of ``users`` emptied. Nulls stay null, as does every other value."""

    def emptied(column: str) -> Column:
        return F.when(F.col("_erased") & F.col(column).isNotNull(), "").otherwise(F.col(column))

    marked = table.join(users.select("user_id", F.lit(True).alias("_erased")), "user_id", "left")
    return marked.withColumns({c: emptied(c) for c in ("full_name", "email")}).select(table.columns)
