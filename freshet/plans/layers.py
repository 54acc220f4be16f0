"""First installation or reset of the stored layers, as tables of the session's catalog.

Tables lie in folders of their own below the shared checkpoint folder. A reset makes new folders and points the tables to
them; the old ones are left to that folder's clean-up, so a query that still reads them isn't disturbed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.time import ts_lit
from freshet.operators.decode import classify_event_changes, classify_user_changes
from freshet.operators.gold import daily_user_activity, with_build_time
from freshet.operators.reports import layer_counts
from freshet.plans import inputs
from freshet.plans.gold import BUILD_NOW, GOLD_FULL_REFRESH_SQL
from freshet.plans.silver import EVENTS_TO_SILVER_SQL, USERS_TO_SILVER_SQL, ingest
from freshet.session import checkpoint_root, new_run_dir
from freshet.sources.schemas import GOLD, SILVER_EVENTS, SILVER_USERS
from freshet.sources.tables import create_table, drop_table, insert_rows

SILVER = {"users_silver": SILVER_USERS, "events_silver": SILVER_EVENTS}
PARTITION_COLUMNS = {"events_silver": "event_date", "gold": "date"}


def set_up_layers(spark: SparkSession, root: str, now: str = BUILD_NOW, database: str = "freshet") -> DataFrame:
    """Create the silver tables and the daily activity table, load both change logs, and run the first build.

    Silver tables of an earlier run are dropped first; the daily activity table is created if missing, and the build
    replaces what it held. Another run therefore doubles nothing. Returns each layer's partition column and row count.
    """
    run = new_run_dir(spark, "set_up_layers")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{checkpoint_root(spark)}/freshet/{database}'")
    users, events, gold = (f"{database}.{layer}" for layer in ("users_silver", "events_silver", "gold"))
    for layer, schema in SILVER.items():
        drop_table(spark, f"{database}.{layer}")
        create_table(spark, f"{database}.{layer}", schema, f"{run}/{layer}", PARTITION_COLUMNS.get(layer))
    create_table(spark, gold, GOLD, f"{run}/gold", "date")

    ingest(classify_user_changes(inputs.user_log(spark, root)), SILVER_USERS.fieldNames(),
           lambda rows: insert_rows(rows, users), f"{run}/quarantine")
    ingest(classify_event_changes(inputs.event_log(spark, root)), SILVER_EVENTS.fieldNames(),
           lambda rows: insert_rows(rows, events, "event_date", ("user_id", "timestamp")), f"{run}/quarantine")

    if not spark.table(gold).isEmpty():
        drop_table(spark, gold)
        create_table(spark, gold, GOLD, f"{run}/gold", "date")
    activity = daily_user_activity(spark.table(events), spark.table(users))
    insert_rows(with_build_time(activity, ts_lit(now)), gold, "date")

    partition = F.create_map(*[F.lit(x) for pair in PARTITION_COLUMNS.items() for x in pair])[F.col("layer")]
    counts = layer_counts({"users_silver": spark.table(users), "events_silver": spark.table(events), "gold": spark.table(gold)})
    return counts.select("layer", partition.alias("partition_column"), "row_count")


# Reference SQL (DuckDB).

SET_UP_LAYERS_SQL = f"""
SELECT 'users_silver' AS layer, NULL AS partition_column, count(*) AS row_count FROM ({USERS_TO_SILVER_SQL})
UNION ALL SELECT 'events_silver', 'event_date', count(*) FROM ({EVENTS_TO_SILVER_SQL})
UNION ALL SELECT 'gold', 'date', count(*) FROM ({GOLD_FULL_REFRESH_SQL})
"""
