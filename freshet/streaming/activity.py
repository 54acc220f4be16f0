"""The daily activity table kept current while users and events change.

One query reads both logs, so a micro-batch may hold changes of either or both. Each batch finds the days and users that
it touches and appends their new rows; readers take the newest row of each. Days of unknown and deleted users are kept
with ``is_active`` false, so they show as soon as an insert arrives.

A batch of events reads the stored rows of its own days only. A rename, a delete or an insert concerns all days of a
user, so a batch that holds one looks through the whole table, which has one row per day, user and batch that changed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from freshet.operators.decode import COUNTED_OPS, MESSAGE_KEY, classify_event_changes, decode_user_changes
from freshet.operators.gold import GOLD_COLUMNS, daily_totals
from freshet.operators.versions import current_users
from freshet.sources.schemas import GOLD
from freshet.streaming.batches import BATCH, latest_per_key, read_batches, write_batch
from freshet.streaming.ingest import not_landed

KEY = ["date", "user_id"]
ACTIVITY = StructType([GOLD[c] for c in GOLD_COLUMNS] + [StructField("is_active", BooleanType(), True)])
# Messages of the event log; those that don't count have no user.
READ_EVENTS = StructType([
    StructField("_topic", StringType(), True),
    StructField("_partition", IntegerType(), True),
    StructField("_seq", LongType(), True),
    StructField("user_id", LongType(), True),
    StructField("timestamp", TimestampType(), True),
])
# User versions, each newer than the one before; ``is_visible`` tells whether it changes what the activity table shows.
USERS = StructType([
    StructField("user_id", LongType(), True),
    StructField("full_name", StringType(), True),
    StructField("email", StringType(), True),
    StructField("is_deleted", IntegerType(), True),
    StructField("_version", LongType(), True),
    StructField("_seq", LongType(), True),
    StructField("is_visible", BooleanType(), True),
])


def _land_users(messages: DataFrame, location: str, batch_id: int) -> None:
    """Store the users of a batch that are newer than what earlier batches stored."""
    shown = F.struct("full_name", "email", "is_deleted")
    order = F.struct("_version", "_seq")
    stored = read_batches(messages.sparkSession, location, USERS, with_batch=True).where(F.col(BATCH) < batch_id)
    held = current_users(stored).select("user_id", shown.alias("_shown"), order.alias("_order"))
    latest = current_users(decode_user_changes(messages)).join(held, "user_id", "left")
    newer = latest.where(F.col("_order").isNull() | (order > F.col("_order")))
    write_batch(newer.withColumn("is_visible", ~shown.eqNullSafe(F.col("_shown"))).select(USERS.fieldNames()), location,
                batch_id)


def _read_events(messages: DataFrame) -> DataFrame:
    """Message, user and time of every event, decoded; those that don't count have no user."""
    counts = F.col("_reject").isNull() & F.col("_op").isin(*COUNTED_OPS)
    return classify_event_changes(messages).select(
        *MESSAGE_KEY, F.when(counts, F.col("user_id")).alias("user_id"), "timestamp")


def _land_events(read: DataFrame, location: str, batch_id: int) -> None:
    """Store the events of a batch that no earlier batch read."""
    rows = read.select(READ_EVENTS.fieldNames()).dropDuplicates(MESSAGE_KEY).persist()
    try:
        stored = read_batches(read.sparkSession, location, READ_EVENTS, with_batch=True)
        write_batch(not_landed(rows, batch_id, stored), location, batch_id)
    finally:
        rows.unpersist()


def _landed_totals(spark: SparkSession, location: str, batch_id: int) -> DataFrame:
    """Daily totals of the events that a batch landed."""
    events = read_batches(spark, f"{location}/events", READ_EVENTS, with_batch=True)
    return daily_totals(events.where((F.col(BATCH) == batch_id) & F.col("user_id").isNotNull()))


def _changed_activity(fresh: DataFrame, location: str, batch_id: int) -> DataFrame:
    """The new rows of all days and users that a batch touches, from its totals, its users and the table before it."""
    spark = fresh.sparkSession
    this, before = F.col(BATCH) == batch_id, F.col(BATCH) < batch_id
    users = read_batches(spark, f"{location}/users", USERS, with_batch=True)
    table = read_batches(spark, f"{location}/activity", ACTIVITY, with_batch=True).where(before)
    changed = users.where(this & F.col("is_visible")).select("user_id", F.lit(True).alias("_changed"))
    if changed.isEmpty():
        days = [row["date"] for row in fresh.select("date").distinct().collect()]
        touched = table.where(F.col("date").isin(days)).join(fresh, KEY, "left_semi")
    else:
        counted = fresh.select(*KEY, F.lit(True).alias("_counted"))
        touched = table.join(changed, "user_id", "left").join(counted, KEY, "left").where("_changed or _counted")
    columns = [*KEY, "total_events", "last_event_at"]
    held = latest_per_key(touched.select(*columns, BATCH), KEY)
    totals = held.select(columns).unionByName(fresh.select(columns)).groupBy(KEY).agg(
        F.sum("total_events").alias("total_events"), F.max("last_event_at").alias("last_event_at"))
    current = current_users(users.where(F.col(BATCH) <= batch_id)).select("user_id", "full_name", "email", "is_deleted")
    return totals.join(current, "user_id", "left").withColumn(
        "is_active", F.coalesce(F.col("is_deleted") == 0, F.lit(False))).select(ACTIVITY.fieldNames())


def stream_daily_activity(user_messages: DataFrame, event_messages: DataFrame, location: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Start keeping the daily activity table under ``location`` current; read it with ``read_daily_activity``.

    A batch that runs again after a failure replaces its own output, and a message read twice changes nothing.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _land_users(batch.where("_log = 'users'"), f"{location}/users", batch_id)
            _land_events(batch.where("_log = 'events'"), f"{location}/events", batch_id)
        finally:
            batch.unpersist()
        fresh = _landed_totals(batch.sparkSession, location, batch_id).persist()
        try:
            write_batch(_changed_activity(fresh, location, batch_id), f"{location}/activity", batch_id, "date")
        finally:
            fresh.unpersist()

    # Events are decoded on their way into a batch, which is kept while it is read twice: without payloads it is small.
    both = user_messages.withColumn("_log", F.lit("users")).unionByName(
        _read_events(event_messages).withColumn("_log", F.lit("events")), allowMissingColumns=True)
    return (
        both.writeStream.queryName("daily_activity")
        .foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_daily_activity(spark: SparkSession, location: str) -> DataFrame:
    """The daily activity of active users as of the last finished batch."""
    rows = latest_per_key(read_batches(spark, f"{location}/activity", ACTIVITY, with_batch=True), KEY)
    return rows.where("is_active").select(GOLD_COLUMNS)
