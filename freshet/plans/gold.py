"""Daily activity table jobs: full refresh, incremental build, backfill, schedule replay, drift.

The table is append-only and versioned by ``_updated_at``; every reader goes
through ``current_gold``. A ``GoldTable`` is a write location plus an optional
read-only base (the table as earlier builds left it), so a build can append
new versions next to a stored table it cannot rewrite.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.time import date_lit, ts_lit, utc_date
from freshet.operators.decode import (
    accepted_rows,
    classify_event_changes,
    classify_user_changes,
    counted_events,
    distinct_activity,
)
from freshet.operators.gold import (
    GOLD_COLUMNS,
    daily_user_activity as build_daily_user_activity,
    daily_totals,
    due_ranges,
    events_in_range,
    events_since_high_water as filter_since_mark,
    high_water_mark as mark_of,
    join_events_to_users,
    read_mark,
    with_build_time,
)
from freshet.operators.quality import not_null_checks
from freshet.operators.versions import active_users, compact_versions, current_gold as resolve_gold, user_order
from freshet.plans import inputs
from freshet.plans.silver import ACTIVE_USERS_SQL, EVENTS_TO_SILVER_SQL
from freshet.session import new_run_dir
from freshet.sources.schemas import GOLD, SILVER_EVENTS, SILVER_USERS
from freshet.sources.tables import append_versions, overwrite_table, partition_dates, scan_table

BUILD_NOW = "2026-02-08 00:00:00"
EPOCH_DAY = date(1970, 1, 1)
GOLD_CHECK_COLUMNS = GOLD_COLUMNS


@dataclass
class GoldTable:
    """Append location of the daily activity table, over an optional read-only base."""

    spark: SparkSession
    location: str
    base: DataFrame | None = None
    written: bool = False
    _base_mark: date | None = None

    def read(self) -> DataFrame:
        parts = [self.base.select(*GOLD.fieldNames())] if self.base is not None else []
        if self.written:
            parts.append(scan_table(self.spark, self.location, GOLD).select(*GOLD.fieldNames()))
        if not parts:
            return self.spark.createDataFrame([], GOLD)
        table = parts[0]
        for part in parts[1:]:
            table = table.unionByName(part)
        return table

    def append(self, rows: DataFrame) -> None:
        append_versions(rows.select(*GOLD.fieldNames()), self.location, partition_by="date")
        self.written = True

    def overwrite(self, rows: DataFrame) -> None:
        overwrite_table(rows.select(*GOLD.fieldNames()), self.location, partition_by="date")
        self.base = None
        self.written = True

    def current(self) -> DataFrame:
        return resolve_gold(self.read())

    def mark(self) -> date:
        """The high-water mark: the latest date held, 1970-01-01 when empty.

        The base table's mark is computed once. The appended versions are
        partitioned by date, so their latest date is read from the folder
        listing, without a job over the rows.
        """
        marks = [EPOCH_DAY]
        if self.base is not None:
            if self._base_mark is None:
                self._base_mark = read_mark(self.base)
            marks.append(self._base_mark)
        if self.written:
            marks.extend(partition_dates(self.spark, self.location, "date"))
        return max(marks)


def incremental_build(events_silver: DataFrame, users_silver: DataFrame, target: GoldTable, now) -> date:
    """Recompute whole days from the target's high-water mark and append them as newer versions.

    The mark is read before anything is written, so the build never reads
    its own output. Days before the mark are untouched, so late events for
    them wait for a backfill or a full refresh. Returns the mark used.
    """
    mark = target.mark()
    rows = build_daily_user_activity(filter_since_mark(events_silver, mark), users_silver)
    target.append(with_build_time(rows, ts_lit(now)))
    return mark


def full_refresh(events_silver: DataFrame, users_silver: DataFrame, target: GoldTable, now) -> None:
    """Rebuild the table from all of silver, replacing whatever it held."""
    target.overwrite(with_build_time(build_daily_user_activity(events_silver, users_silver), ts_lit(now)))


def backfill(events_silver: DataFrame, users_silver: DataFrame, target: GoldTable, start: date, end: date, now) -> None:
    """Recompute the days ``[start, end]`` from all events, late ones included, as newer versions."""
    rows = build_daily_user_activity(events_in_range(events_silver, start, end), users_silver)
    target.append(with_build_time(rows, ts_lit(now)))


class GoldCheckFailed(RuntimeError):
    """Raised by the scheduled build when a not-null check of the daily activity table fails."""


def refresh_and_check(events_silver: DataFrame, users_silver: DataFrame, target: GoldTable, now,
                      checks_location: str) -> DataFrame:
    """Incremental build, then the six not-null checks on its current view.

    The build's rows stay written even when a check fails. The check results
    are written to ``checks_location`` and returned as stored.
    """
    incremental_build(events_silver, users_silver, target, now)
    checks = not_null_checks(target.current(), GOLD_CHECK_COLUMNS)
    checks.write.mode("errorifexists").parquet(checks_location)
    return target.spark.read.parquet(checks_location)


def raise_on_failed_checks(checks: DataFrame) -> None:
    failed = [row["column_name"] for row in checks.where(~F.col("passed")).select("column_name").collect()]
    if failed:
        raise GoldCheckFailed(f"not-null checks failed for: {', '.join(sorted(failed))}")


# Jobs over a table folder.


def daily_user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per day and active user: events, last event time, and the user's current name and email."""
    totals = daily_totals(inputs.counted_activity(spark, root))
    return join_events_to_users(totals, active_users(inputs.users_silver(spark, root))).select(*GOLD_COLUMNS)


def gold_full_refresh(spark: SparkSession, root: str, now: str = BUILD_NOW) -> DataFrame:
    """Rebuild the daily activity table from both logs, partitioned by date, and return it as written."""
    target = GoldTable(spark, f"{new_run_dir(spark, 'gold_full_refresh')}/gold")
    full_refresh(inputs.events_silver(spark, root), inputs.users_silver(spark, root), target, now)
    return target.read()


def _stored_target(spark: SparkSession, root: str, job: str) -> GoldTable:
    return GoldTable(spark, f"{new_run_dir(spark, job)}/gold", base=inputs.stored_gold(spark, root))


def gold_incremental(spark: SparkSession, root: str, now: str = BUILD_NOW) -> DataFrame:
    """Append the days from the stored table's mark onward and return the table's current view."""
    target = _stored_target(spark, root, "gold_incremental")
    incremental_build(inputs.events_silver(spark, root), inputs.users_silver(spark, root), target, now)
    return target.current()


def gold_refresh_and_check(spark: SparkSession, root: str, now: str = BUILD_NOW) -> DataFrame:
    """The scheduled daily job's body: incremental build, then the six not-null checks."""
    run = new_run_dir(spark, "gold_refresh_and_check")
    target = GoldTable(spark, f"{run}/gold", base=inputs.stored_gold(spark, root))
    return refresh_and_check(
        inputs.events_silver(spark, root), inputs.users_silver(spark, root), target, now, f"{run}/checks"
    )


def scheduled_gold_build(spark: SparkSession, root: str, now: str = BUILD_NOW) -> DataFrame:
    """The scheduled daily job: as ``gold_refresh_and_check``, failing when any check fails."""
    checks = gold_refresh_and_check(spark, root, now)
    raise_on_failed_checks(checks)
    return checks


def gold_backfill(spark: SparkSession, root: str, start: str = "2026-01-10", end: str = "2026-01-12",
                  now: str = BUILD_NOW) -> DataFrame:
    """Recompute a date range from all messages and return the range's current view."""
    first, last = date.fromisoformat(start), date.fromisoformat(end)
    target = _stored_target(spark, root, "gold_backfill")
    backfill(inputs.events_silver(spark, root), inputs.users_silver(spark, root), target, first, last, now)
    return target.current().where(F.col("date").between(date_lit(first), date_lit(last)))


def schedule(first_day: str, last_day: str, at: str = "02:00:00") -> list[datetime]:
    """Build times: ``at`` UTC on each day from ``first_day`` to ``last_day``."""
    day, end = date.fromisoformat(first_day), date.fromisoformat(last_day)
    clock = datetime.strptime(at, "%H:%M:%S").time()
    times = []
    while day <= end:
        times.append(datetime.combine(day, clock, tzinfo=timezone.utc))
        day += timedelta(days=1)
    return times


def replay_schedule(spark: SparkSession, user_messages: DataFrame, event_messages: DataFrame, target: GoldTable,
                    builds: list[datetime], work: str) -> GoldTable:
    """Run the incremental build at each time of ``builds``, seeing only messages that had arrived.

    Both logs are decoded once into work tables under ``work`` that keep each
    row's broker time (``_message_ts``); events are partitioned by event date.
    A build's high-water-mark filter on ``event_date`` prunes the event table to
    the days it recomputes. Users are carried from build to build: each one
    merges the changes since the last into the table of current users, delete
    markers included, so no build ranks the whole history again. One append per
    build; late events and later deletes play out as they did.
    """
    extra = ["_message_ts"]
    users_at, events_at = f"{work}/users", f"{work}/events"
    changes = accepted_rows(classify_user_changes(user_messages), SILVER_USERS.fieldNames() + extra)
    changes.sortWithinPartitions("_message_ts").write.mode("errorifexists").parquet(users_at)
    events = accepted_rows(classify_event_changes(event_messages), SILVER_EVENTS.fieldNames() + extra)
    events.write.mode("errorifexists").partitionBy("event_date").parquet(events_at)
    changes, events = spark.read.parquet(users_at), spark.read.parquet(events_at)
    current, since = spark.createDataFrame([], SILVER_USERS), F.lit(True)
    for number, build_time in enumerate(builds):
        visible = F.col("_message_ts") <= ts_lit(build_time)
        merged = current.unionByName(changes.where(since & visible).select(*SILVER_USERS.fieldNames()))
        compact_versions(merged, ["user_id"], user_order()).write.parquet(f"{work}/current_users/{number}")
        current, since = scan_table(spark, f"{work}/current_users/{number}", SILVER_USERS), ~visible
        incremental_build(events.where(visible), current, target, build_time)
    return target


def daily_schedule_replay(spark: SparkSession, root: str, first_day: str = "2026-01-06",
                          last_day: str = "2026-02-08") -> DataFrame:
    """Replay the daily schedule from an empty table and return the current view after the last build."""
    run = new_run_dir(spark, "daily_schedule_replay")
    target = GoldTable(spark, f"{run}/gold")
    replay_schedule(spark, inputs.user_log(spark, root), inputs.event_log(spark, root), target,
                    schedule(first_day, last_day), f"{run}/work")
    return target.current()


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """The latest date in the stored daily activity table over all versions."""
    return mark_of(inputs.stored_gold(spark, root))


def events_since_high_water(spark: SparkSession, root: str) -> DataFrame:
    """Counted events per day that the next incremental build will read."""
    mark = read_mark(inputs.stored_gold(spark, root))
    events = counted_events(inputs.events_silver(spark, root))
    return (
        filter_since_mark(events, mark)
        .groupBy(F.col("event_date").alias("date"))
        .agg(F.count(F.lit(1)).alias("events"))
    )


def current_gold(spark: SparkSession, root: str) -> DataFrame:
    """Latest stored version of each day and user."""
    return resolve_gold(inputs.stored_gold(spark, root))


def compact_gold_versions(spark: SparkSession, root: str) -> DataFrame:
    """Write the current version of every day and user to a new location, so readers need not resolve every build.

    The stored table stays as it is. Later builds can be appended to the compacted one, whose rows keep their build time.
    """
    location = f"{new_run_dir(spark, 'compact_gold_versions')}/gold_compacted"
    append_versions(resolve_gold(inputs.stored_gold(spark, root)), location, partition_by="date")
    return scan_table(spark, location, GOLD).select(*GOLD.fieldNames())


def gold_drift(spark: SparkSession, root: str) -> DataFrame:
    """Day-user rows where the stored table and a fresh rebuild disagree, up to the stored mark."""
    stored_all = inputs.stored_gold(spark, root)
    mark = read_mark(stored_all)
    upto = F.col("date") <= date_lit(mark)
    stored = resolve_gold(stored_all).where(upto).select(*GOLD_COLUMNS)
    rebuilt = daily_user_activity(spark, root).where(upto)
    s = stored.select("date", "user_id", *[F.col(c).alias(f"s_{c}") for c in GOLD_COLUMNS[2:]], F.lit(True).alias("_s"))
    r = rebuilt.select("date", "user_id", *[F.col(c).alias(f"r_{c}") for c in GOLD_COLUMNS[2:]], F.lit(True).alias("_r"))
    joined = s.join(r, ["date", "user_id"], "full_outer")
    same = None
    for c in GOLD_COLUMNS[2:]:
        test = F.col(f"s_{c}").eqNullSafe(F.col(f"r_{c}"))
        same = test if same is None else same & test
    status = (
        F.when(F.col("_r").isNull(), F.lit("only_stored"))
        .when(F.col("_s").isNull(), F.lit("only_rebuilt"))
        .when(~same, F.lit("different"))
    )
    return (
        joined.select("date", "user_id", status.alias("status"),
                      F.col("s_total_events").alias("stored_events"), F.col("r_total_events").alias("rebuilt_events"))
        .where(F.col("status").isNotNull())
    )


def gold_rebuild_plan(spark: SparkSession, root: str) -> DataFrame:
    """The date ranges that backfills must recompute for the stored table to match a full refresh, with their size.

    The event log is decoded once, into totals per day and user from which both the rebuilt rows and the late arrivals come.
    """
    start, end = map(ts_lit, inputs.ACTIVITY_PERIOD)
    late = (F.col("_op").isin("c", "u") & (F.col("timestamp") >= start) & (F.col("timestamp") < end)
            & (utc_date(F.col("_ingested_at")) > utc_date(F.col("timestamp"))))
    events = distinct_activity(inputs.classified_events(spark, root), late.cast("int").alias("late"))
    location = f"{new_run_dir(spark, 'gold_rebuild_plan')}/totals"
    daily_totals(events, F.sum("late").alias("late")).write.parquet(location)
    totals = spark.read.parquet(location)
    rebuilt = join_events_to_users(totals.drop("late"), active_users(inputs.users_silver(spark, root)))
    return due_ranges(current_gold(spark, root), rebuilt, totals.groupBy("date").agg(F.sum("late").alias("late")))


# Reference SQL (DuckDB).

COUNTED_EVENTS_SQL = f"""
SELECT * FROM ({EVENTS_TO_SILVER_SQL}) WHERE _op IN ('r', 'c', 'u') AND user_id IS NOT NULL
"""

DAILY_USER_ACTIVITY_SQL = f"""
SELECT e.date, e.user_id, u.full_name, u.email, e.total_events, e.last_event_at
FROM (
    SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, user_id,
           count(*) AS total_events, max("timestamp") AS last_event_at
    FROM ({COUNTED_EVENTS_SQL}) GROUP BY 1, 2
) e
JOIN ({ACTIVE_USERS_SQL}) u ON e.user_id = u.user_id
"""

_BUILD_NOW_SQL = "TIMESTAMPTZ '2026-02-08 00:00:00+00'"

GOLD_FULL_REFRESH_SQL = f"""
SELECT *, {_BUILD_NOW_SQL} AS _updated_at FROM ({DAILY_USER_ACTIVITY_SQL})
"""

# Latest version per (date, user_id); ties on _updated_at go to the greatest values, nulls lowest.
_CURRENT_ORDER = (
    "_updated_at DESC, total_events DESC NULLS LAST, last_event_at DESC NULLS LAST, "
    "full_name DESC NULLS LAST, email DESC NULLS LAST"
)


def current_gold_sql(versions: str) -> str:
    return f"""
    SELECT date, user_id, full_name, email, total_events, last_event_at, _updated_at FROM ({versions})
    QUALIFY row_number() OVER (PARTITION BY date, user_id ORDER BY {_CURRENT_ORDER}) = 1
    """


STORED_GOLD_SQL = "SELECT date, user_id, full_name, email, total_events, last_event_at, _updated_at FROM user_activity_daily"

CURRENT_GOLD_SQL = current_gold_sql(STORED_GOLD_SQL)

HIGH_WATER_MARK_SQL = "SELECT coalesce(max(date), DATE '1970-01-01') AS mark FROM user_activity_daily"

GOLD_INCREMENTAL_SQL = current_gold_sql(f"""
    {STORED_GOLD_SQL}
    UNION ALL
    SELECT *, {_BUILD_NOW_SQL} FROM ({DAILY_USER_ACTIVITY_SQL}) WHERE date >= ({HIGH_WATER_MARK_SQL})
""")

GOLD_REFRESH_AND_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS failures, "
    f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM ({GOLD_INCREMENTAL_SQL})"
    for c in GOLD_CHECK_COLUMNS
)

GOLD_BACKFILL_SQL = f"""
SELECT * FROM ({current_gold_sql(f'''
    {STORED_GOLD_SQL}
    UNION ALL
    SELECT *, {_BUILD_NOW_SQL} FROM ({DAILY_USER_ACTIVITY_SQL}) WHERE date BETWEEN DATE '2026-01-10' AND DATE '2026-01-12'
''')}) WHERE date BETWEEN DATE '2026-01-10' AND DATE '2026-01-12'
"""

EVENTS_SINCE_HIGH_WATER_SQL = f"""
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, count(*) AS events
FROM ({COUNTED_EVENTS_SQL})
WHERE CAST(timezone('UTC', "timestamp") AS DATE) >= ({HIGH_WATER_MARK_SQL})
GROUP BY 1
"""

GOLD_DRIFT_SQL = f"""
WITH s AS (SELECT * FROM ({CURRENT_GOLD_SQL}) WHERE date <= ({HIGH_WATER_MARK_SQL})),
     r AS (SELECT * FROM ({DAILY_USER_ACTIVITY_SQL}) WHERE date <= ({HIGH_WATER_MARK_SQL}))
SELECT coalesce(s.date, r.date) AS date, coalesce(s.user_id, r.user_id) AS user_id,
       CASE WHEN r.user_id IS NULL THEN 'only_stored' WHEN s.user_id IS NULL THEN 'only_rebuilt' ELSE 'different' END AS status,
       s.total_events AS stored_events, r.total_events AS rebuilt_events
FROM s FULL OUTER JOIN r ON s.date = r.date AND s.user_id = r.user_id
WHERE s.user_id IS NULL OR r.user_id IS NULL
   OR s.total_events IS DISTINCT FROM r.total_events OR s.last_event_at IS DISTINCT FROM r.last_event_at
   OR s.full_name IS DISTINCT FROM r.full_name OR s.email IS DISTINCT FROM r.email
"""

GOLD_REBUILD_PLAN_SQL = f"""
WITH stale AS (
    SELECT r.date, count(*) AS stale_rows FROM ({DAILY_USER_ACTIVITY_SQL}) r
    LEFT JOIN ({CURRENT_GOLD_SQL}) s ON s.date = r.date AND s.user_id = r.user_id
    WHERE s.user_id IS NULL OR s.total_events IS DISTINCT FROM r.total_events
       OR s.last_event_at IS DISTINCT FROM r.last_event_at OR s.full_name IS DISTINCT FROM r.full_name
       OR s.email IS DISTINCT FROM r.email
    GROUP BY 1
), late AS (
    SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, count(*) AS late FROM ({EVENTS_TO_SILVER_SQL})
    WHERE _op IN ('c', 'u') AND user_id IS NOT NULL AND "timestamp" >= TIMESTAMPTZ '2026-01-05 00:00:00+00'
      AND "timestamp" < TIMESTAMPTZ '2026-02-04 00:00:00+00'
      AND CAST(timezone('UTC', _ingested_at) AS DATE) > CAST(timezone('UTC', "timestamp") AS DATE)
    GROUP BY 1
), starts AS (
    SELECT *, CASE WHEN date - lag(date) OVER (ORDER BY date) = 1 THEN 0 ELSE 1 END AS opens FROM stale LEFT JOIN late USING (date)
), runs AS (
    SELECT *, sum(opens) OVER (ORDER BY date) AS run FROM starts
)
SELECT min(date) AS start_date, max(date) AS end_date, count(*) AS days, sum(stale_rows) AS stale_rows,
       coalesce(sum(late), 0) AS late_events FROM runs GROUP BY run
"""
