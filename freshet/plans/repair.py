"""Repair jobs: restore changes that the connector lost, and erase the names of deleted users."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.time import ts_lit
from freshet.operators import repair
from freshet.operators.decode import decode_user_changes
from freshet.operators.versions import current_users
from freshet.plans import inputs
from freshet.plans.gold import STORED_GOLD_SQL
from freshet.plans.silver import CURRENT_USERS_SQL, USERS_TO_SILVER_SQL
from freshet.session import new_run_dir
from freshet.sources.schemas import SILVER_USERS
from freshet.sources.tables import append_versions, read_table, scan_table


def recover_lost_changes(spark: SparkSession, root: str, lost_from: str = "2026-01-22 08:00:00",
                         exported_at: str = "2026-01-25 00:00:00") -> DataFrame:
    """Repair silver users after a connector reset lost the changes between ``lost_from`` and a full export.

    Silver holds all other messages. The repair appends versions for the users that need one, and the job returns every
    user as they are then, with ``repaired`` for those.
    """
    location = f"{new_run_dir(spark, 'recover_lost_changes')}/users_silver"
    arrived = F.col("timestamp")
    lost = F.coalesce((arrived >= ts_lit(lost_from)) & (arrived < ts_lit(exported_at)), F.lit(False))
    append_versions(decode_user_changes(inputs.user_log(spark, root).where(~lost)), location)
    export = read_table(spark, root, "user_snapshots").where(F.col("snapshot_at") == ts_lit(exported_at))
    append_versions(repair.missing_versions(scan_table(spark, location, SILVER_USERS), export, exported_at), location)
    return current_users(scan_table(spark, location, SILVER_USERS)).select(
        "user_id", "full_name", "email", "updated_at", "is_deleted",
        F.col("_topic").eqNullSafe(F.lit(repair.EXPORT)).alias("repaired"))


def erase_deleted_users(spark: SparkSession, root: str) -> DataFrame:
    """Write silver users and the daily activity table without the names and emails of deleted users.

    Soft deletes leave them in older rows. Returns the deleted users with the number of rows that held a name or an email.
    """
    run = new_run_dir(spark, "erase_deleted_users")
    activity = inputs.stored_gold(spark, root)
    silver = inputs.users_silver(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        users = repair.deleted_users(silver)
        for table, name in ((silver, "silver_rows"), (activity, "gold_rows")):
            users = users.join(repair.named_rows(table, name), "user_id", "left").fillna(0, [name])
        users.write.parquet(f"{run}/erased_users")
        users = spark.read.parquet(f"{run}/erased_users")
        append_versions(repair.without_names(silver, users), f"{run}/users_silver")
        append_versions(repair.without_names(activity, users), f"{run}/gold", partition_by="date")
    finally:
        silver.unpersist()
    return users


# Reference SQL (DuckDB).

_ARRIVED_USERS = """(SELECT * FROM user_change_log WHERE ("timestamp" >= TIMESTAMPTZ '2026-01-22 08:00:00+00'
    AND "timestamp" < TIMESTAMPTZ '2026-01-25 00:00:00+00') IS NOT TRUE)"""

RECOVER_LOST_CHANGES_SQL = f"""
WITH held AS ({CURRENT_USERS_SQL.replace("user_change_log", _ARRIVED_USERS)}), exported AS (
    SELECT user_id, coalesce(full_name, '') AS full_name, coalesce(email, '') AS email,
           coalesce(date_trunc('second', updated_at), to_timestamp(0)) AS updated_at
    FROM user_snapshots WHERE snapshot_at = TIMESTAMPTZ '2026-01-25 00:00:00+00' AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST, full_name DESC NULLS LAST,
                               email DESC NULLS LAST) = 1
), due AS (
    SELECT coalesce(h.user_id, e.user_id) AS user_id, h.user_id IS NULL AS is_new,
           h.full_name AS held_name, h.email AS held_email, h.updated_at AS held_at, h.is_deleted AS held_deleted,
           coalesce(h._version > epoch_ms(TIMESTAMPTZ '2026-01-25 00:00:00+00'), false) AS newer,
           coalesce(e.full_name, '') AS full_name, coalesce(e.email, '') AS email,
           coalesce(e.updated_at, to_timestamp(0)) AS updated_at, CAST(e.user_id IS NULL AS INTEGER) AS is_deleted
    FROM held h FULL JOIN exported e ON h.user_id = e.user_id
)
SELECT user_id, CASE WHEN newer THEN held_name ELSE full_name END AS full_name,
       CASE WHEN newer THEN held_email ELSE email END AS email,
       CASE WHEN newer THEN held_at ELSE updated_at END AS updated_at,
       CASE WHEN newer THEN held_deleted ELSE is_deleted END AS is_deleted,
       NOT newer AND (is_new OR (held_name, held_email, held_at, held_deleted)
                      IS DISTINCT FROM (full_name, email, updated_at, is_deleted)) AS repaired
FROM due
"""

ERASE_DELETED_USERS_SQL = f"""
SELECT u.user_id, u._version AS deleted_at, coalesce(s.held, 0) AS silver_rows, coalesce(g.held, 0) AS gold_rows
FROM ({CURRENT_USERS_SQL}) u
LEFT JOIN (SELECT user_id, count(*) AS held FROM ({USERS_TO_SILVER_SQL}) WHERE full_name <> '' OR email <> '' GROUP BY 1) s
  ON s.user_id = u.user_id
LEFT JOIN (SELECT user_id, count(*) AS held FROM ({STORED_GOLD_SQL}) WHERE full_name <> '' OR email <> '' GROUP BY 1) g
  ON g.user_id = u.user_id
WHERE u.is_deleted = 1
"""
