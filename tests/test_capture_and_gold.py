"""Capture encoders round-trip through the decoders; approximate queries stay within their error;
the daily activity table keeps its incremental guarantees; plans keep their intended shape."""

from __future__ import annotations

import json
import tempfile
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from table_support import data_dir
from freshet.operators.decode import decode_event_changes, decode_user_changes
from freshet.operators import slo
from freshet.operators.gold import daily_user_activity
from freshet.operators.versions import current_events, current_gold
from freshet.plans import gold, inputs, monitoring
from freshet.sources.schemas import SILVER_EVENTS, SILVER_USERS
from freshet.sources.tables import append_facts, append_versions, scan_table

ROOT = "sf0.01"


def as_messages(changes, topic, key="key", value="value"):
    """Number encoded changes as offsets of one partition, stamped now."""
    order = Window.orderBy(F.col(key), F.col(value))
    return changes.select(
        F.col(key).alias("key"), F.col(value).alias("value"), F.lit(topic).alias("topic"), F.lit(0).alias("partition"),
        (F.row_number().over(order) - 1).cast("bigint").alias("offset"), F.current_timestamp().alias("timestamp"),
    )


def _json(text):
    return None if text is None or text == "" else json.dumps(json.loads(text), sort_keys=True)


def test_approximate_daily_active_users_within_five_percent(spark):
    root = data_dir(ROOT)
    approx = {r.date: r.users for r in monitoring.approx_daily_active_users(spark, root).collect()}
    counted = inputs.events_silver(spark, root).where("_op IN ('r', 'c', 'u') AND user_id IS NOT NULL")
    exact = {r.d: r.n for r in counted.groupBy(F.to_date("timestamp").alias("d")).agg(F.countDistinct("user_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_approximate_latency_quantiles_within_rank_error(spark):
    root = data_dir(ROOT)
    inserts = inputs.events_silver(spark, root).where("_op = 'c'").withColumn(
        "lat", F.unix_seconds("_ingested_at") - F.unix_seconds("timestamp"))
    by_day = {}
    for r in inserts.select(F.to_date("timestamp").alias("d"), "lat").collect():
        by_day.setdefault(r.d, []).append(r.lat)
    for row in monitoring.approx_latency_quantiles(spark, root).collect():
        values = sorted(by_day[row.date])
        assert row.events == len(values)
        for q, got in ((0.5, row.p50_s), (0.9, row.p90_s), (0.99, row.p99_s)):
            ranks = [i for i, v in enumerate(values, 1) if v == got]
            assert ranks, f"{got} is not a latency of {row.date}"
            assert min(abs(r - q * len(values)) for r in ranks) <= 0.01 * len(values) + 1


@pytest.fixture(scope="module")
def stored_silver(spark):
    """Silver written once, as the ingest jobs leave it."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = data_dir(ROOT)
    append_versions(inputs.users_silver(spark, root), f"{folder}/users")
    append_facts(inputs.events_silver(spark, root), f"{folder}/events")
    return scan_table(spark, f"{folder}/users", SILVER_USERS), scan_table(spark, f"{folder}/events", SILVER_EVENTS), folder


def test_incremental_build_twice_changes_only_the_build_time(spark, stored_silver):
    users, events, folder = stored_silver
    target = gold.GoldTable(spark, f"{folder}/gold-twice", base=inputs.stored_gold(spark, data_dir(ROOT)))
    gold.incremental_build(events, users, target, "2026-02-08 00:00:00")
    once = {tuple(r)[:6]: r[6] for r in target.current().collect()}
    gold.incremental_build(events, users, target, "2026-02-09 00:00:00")
    twice = {tuple(r)[:6]: r[6] for r in target.current().collect()}
    assert once.keys() == twice.keys()
    changed = {k for k in twice if twice[k] != once[k]}
    assert changed and all(twice[k] == datetime(2026, 2, 9) for k in changed)


def test_incremental_from_empty_equals_full_refresh(spark, stored_silver):
    users, events, folder = stored_silver
    target = gold.GoldTable(spark, f"{folder}/gold-empty")
    gold.incremental_build(events, users, target, "2026-02-08 00:00:00")
    full = gold.GoldTable(spark, f"{folder}/gold-full")
    gold.full_refresh(events, users, full, "2026-02-08 00:00:00")
    assert Counter(map(tuple, target.current().collect())) == Counter(map(tuple, full.read().collect()))


def test_scheduled_build_fails_on_a_null_name(spark):
    with pytest.raises(gold.GoldCheckFailed):
        gold.scheduled_gold_build(spark, data_dir("odd"))


def test_compaction_keeps_current_users(spark, stored_silver):
    users, _, _ = stored_silver
    from freshet.operators.versions import active_users, compact_versions, user_order

    compacted = compact_versions(users, ["user_id"], user_order())
    assert Counter(map(tuple, active_users(compacted).collect())) == Counter(map(tuple, active_users(users).collect()))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_build_over_stored_silver_prunes_columns_and_days(spark, stored_silver):
    users, events, _ = stored_silver
    since = events.where(F.col("event_date") >= F.lit("2026-01-25").cast("date"))
    plan = _plan(daily_user_activity(since, users))
    assert "PartitionFilters: [isnotnull(event_date" in plan
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert len(scans) == 2 and all("metadata" not in line and "event_type" not in line for line in scans)


def test_batch_plans_run_no_python(spark):
    root = data_dir(ROOT)
    for df in (daily_user_activity(inputs.events_silver(spark, root), inputs.users_silver(spark, root)),
               monitoring.alert_states(spark, root), current_gold(inputs.stored_gold(spark, root))):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_latest_version_read_limits_before_the_shuffle(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(current_gold(inputs.stored_gold(spark, data_dir(ROOT))))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan


def test_flat_feed_messages_decode_to_the_stored_feeds(spark):
    from freshet.sources import legacy
    from freshet.sources.tables import read_table

    root = data_dir(ROOT)
    for name, reader, fields in (("legacy_user_feed", legacy.read_flat_users, ["id", "name", "email", "created_at"]),
                                 ("legacy_event_feed", legacy.read_flat_events,
                                  ["_id", "event_type", "amount", "user_id", "timestamp"])):
        feed = read_table(spark, root, name)
        as_json = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
        messages = feed.select(
            F.lit(None).cast("string").alias("key"),
            F.when(F.col("_offset") % 2 == 0, F.to_json(F.struct(F.parse_json(as_json).alias("after"))))
            .otherwise(as_json).alias("value"),
            F.lit(name).alias("topic"), F.col("_partition").alias("partition"), F.col("_offset").alias("offset"),
            F.col("_ingested_at").alias("timestamp"),
        )
        columns = fields + ["_partition", "_offset", "_ingested_at"]
        assert Counter(map(tuple, reader(messages).select(*columns).collect())) == Counter(
            map(tuple, feed.select(*columns).collect()))


def test_schedule_replay_equals_brute_force_replay(spark):
    """Each build decodes only the messages that had arrived by then, from scratch; the result must be the same."""
    from freshet.functions.time import ts_lit
    from freshet.session import new_run_dir

    root = data_dir("sf0.001")
    replayed = Counter(map(tuple, gold.daily_schedule_replay(spark, root, "2026-01-06", "2026-01-20").collect()))
    target = gold.GoldTable(spark, f"{new_run_dir(spark, 'brute_force_replay')}/gold")
    for build_time in gold.schedule("2026-01-06", "2026-01-20"):
        visible = F.col("timestamp") <= ts_lit(build_time)
        gold.incremental_build(decode_event_changes(inputs.event_log(spark, root).where(visible)),
                               decode_user_changes(inputs.user_log(spark, root).where(visible)), target, build_time)
    assert replayed == Counter(map(tuple, target.current().collect()))


def test_current_events_survive_event_compaction(spark):
    from freshet.plans import silver

    root = data_dir(ROOT)
    compacted = silver.compact_event_versions(spark, root)
    assert Counter(map(tuple, current_events(compacted).collect())) == Counter(
        map(tuple, current_events(inputs.events_silver(spark, root)).collect()))


def test_trailing_hour_is_the_same_in_day_blocks_and_in_one_block(spark):
    events = inputs.events_silver(spark, data_dir(ROOT))
    args = ("2026-01-13 22:30:00", "2026-01-15 01:30:00")

    def rows(block_min):
        df = slo.throughput_degradation(spark, events, *args, block_min=block_min)
        return sorted(tuple(r) for r in df.collect())

    blocked = rows(97)
    assert len(blocked) == 27 * 60 + 1
    assert blocked == rows(10**6)
    assert any(r[1] > 0 for r in blocked)
