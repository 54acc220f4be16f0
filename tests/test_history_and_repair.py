"""Joins with past user values, replay of the quarantine, payload profiles, rebuild ranges and the set-up of layers."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from freshet.functions.time import ts_lit
from freshet.operators.as_of import join_as_of
from freshet.operators.decode import classify_user_changes
from freshet.operators.gold import due_ranges
from freshet.operators.payloads import field_profile, image_fields
from freshet.operators.quarantine import outcomes_per_reason, replay
from freshet.operators.versions import current_gold
from freshet.plans import gold, inputs, layers
from freshet.session import new_run_dir
from freshet.sources.schemas import GOLD, MESSAGE, QUARANTINE
from freshet.sources.tables import create_table, drop_table, insert_rows
from table_support import data_dir


@pytest.mark.parametrize("block_ms", [1, 10, 86_400_000])
def test_as_of_join_equals_brute_force_for_a_hot_key(spark, block_ms):
    rng = random.Random(6)
    periods = []
    for user in range(5):
        start = rng.randrange(20)
        while start < 90:
            end = start + rng.randrange(1, 25)
            periods.append((user, start, end if end < 90 else None, f"{user}-{start}"))
            start = end + rng.choice([0, 0, 7])
    facts = [(i, rng.choice([0, 0, 0, 0, 1, 2, 3, 9, None]), rng.randrange(-5, 120)) for i in range(600)]
    found = join_as_of(spark.createDataFrame(facts, "id long, user long, at long"), spark.createDataFrame(
        periods, "user long, valid_from long, valid_to long, name string"), "user", F.col("at"), ["name"], block_ms)
    expected = [(*fact, next((name for user, start, end, name in periods if user == fact[1] and start <= fact[2]
                              and (end is None or fact[2] < end)), None)) for fact in facts]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def messages(spark, values):
    """Made-up change messages of the user topic, one a second, from (key, value) pairs."""
    rows = [(key, value, "postgres.public.users", 0, i) for i, (key, value) in enumerate(values)]
    return spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset long").withColumn(
        "timestamp", F.timestamp_seconds(F.lit(1_767_600_000) + F.col("offset"))).select(MESSAGE.fieldNames())


GOOD = '{"op": "c", "ts_ms": 5, "after": {"user_id": 1, "full_name": "A"}}'


def test_every_quarantined_message_has_one_outcome(spark):
    user = messages(spark, [(None, f"\n {GOOD} "), (None, GOOD), (None, "null"), (None, None), (None, " "), (None, "{bad")])
    stored = user.unionByName(user.limit(2)).unionByName(user.withColumn("topic", F.lit("another"))).select(
        "*", F.lit("no_key").alias("reason"), F.current_timestamp().alias("quarantined_at")).select(QUARANTINE.fieldNames())
    replayed = replay(stored)
    assert {tuple(r) for r in outcomes_per_reason(replayed).collect()} == {
        ("postgres.public.users", "no_key", 6, 2, 3, 1), ("another", "no_key", 6, 0, 0, 6)}
    accepted = replayed.where("outcome = 'accepted'").select(MESSAGE.fieldNames())
    assert classify_user_changes(accepted).where("_reject is null").count() == 2


def test_profile_shows_renamed_and_retyped_fields(spark):
    log = messages(spark, [
        (None, GOOD), (None, '{"op": "u", "ts_ms": 6, "after": {"user_id": 1, "fullName ": null, "email": ["x"]}}'),
        (None, '{"op": "u", "ts_ms": 7, "after": {"user_id": 2, "full_name": 7.5}}'), (None, "{bad"),
        (None, '{"op": "d", "ts_ms": 8, "before": {"user_id": 2}, "after": null}')])
    profile = field_profile(image_fields(classify_user_changes(log.unionByName(log), with_image=True))).collect()
    assert {(r.field, r.json_type): (r.messages, round(r.share * 3)) for r in profile} == {
        ("user_id", "number"): (3, 3), ("full_name", "string"): (1, 1), ("full_name", "number"): (1, 1),
        ("fullName ", "null"): (1, 1), ("email", "array"): (1, 1)}
    user_id = next(r for r in profile if r.field == "user_id")
    assert user_id.last_at - user_id.first_at == timedelta(seconds=2)


def test_backfilling_the_planned_ranges_gives_every_row_of_a_full_refresh(spark):
    root = data_dir("sf0.001")
    events, users = inputs.events_silver(spark, root), inputs.users_silver(spark, root)
    target = gold.GoldTable(spark, f"{new_run_dir(spark, 'test')}/gold", base=inputs.stored_gold(spark, root))
    plan = gold.gold_rebuild_plan(spark, root).orderBy("start_date").collect()
    assert plan and all(a.end_date + timedelta(days=1) < b.start_date for a, b in zip(plan, plan[1:]))
    for part in plan:
        assert part.days == (part.end_date - part.start_date).days + 1
        gold.backfill(events, users, target, part.start_date, part.end_date, gold.BUILD_NOW)
    held = target.current().drop("_updated_at")
    rebuilt = gold.daily_user_activity(spark, root).select(held.columns)
    assert set(map(tuple, rebuilt.collect())) <= set(map(tuple, held.collect()))


def test_days_without_stale_rows_are_in_no_range(spark):
    def table(*rows):
        return spark.createDataFrame(rows, "day int, user_id long, full_name string, email string, total_events long").select(
            F.date_add(F.lit("2026-01-01").cast("date"), F.col("day")).alias("date"), "user_id", "full_name", "email",
            "total_events", ts_lit("2026-01-01 00:00:00").alias("last_event_at"))

    stored = table((1, 1, "a", None, 3), (2, 1, "a", None, 3), (3, 1, "a", None, 3), (9, 5, "only stored", None, 1))
    rebuilt = table((1, 1, "A", None, 3), (2, 1, "a", "", 3), (3, 1, "a", None, 3), (4, 1, None, None, 1), (4, 2, "b", None, 1))
    late = table((1, 0, "", "", 0), (3, 0, "", "", 0)).select("date", F.lit(7).alias("late"))
    found = due_ranges(stored, rebuilt, late).collect()
    assert {(r.start_date.day, r.end_date.day, r.days, r.stale_rows, r.late_events) for r in found} == {(2, 3, 2, 2, 7), (5, 5, 1, 2, 0)}
    assert due_ranges(stored, stored, late).isEmpty()


def test_setting_up_again_doubles_nothing(spark):
    root = data_dir("sf0.001")
    first = {tuple(r) for r in layers.set_up_layers(spark, root, database="set_up_test").collect()}
    old = spark.table("set_up_test.gold")
    insert_rows(old.limit(5), "set_up_test.gold", "date")
    assert {tuple(r) for r in layers.set_up_layers(spark, root, database="set_up_test").collect()} == first
    assert {layer: column for layer, column, _ in first} == {"users_silver": None, "events_silver": "event_date", "gold": "date"}
    table = spark.table("set_up_test.gold")
    assert current_gold(table).count() == table.count() == gold.gold_full_refresh(spark, root).count()
    assert old.count() > 0


def test_tables_whose_files_would_go_are_not_dropped(spark):
    location = new_run_dir(spark, "test")
    create_table(spark, "kept_layer", GOLD, f"{location}/kept", "date")
    drop_table(spark, "kept_layer")
    drop_table(spark, "kept_layer")
    spark.sql(f"CREATE DATABASE own_files LOCATION '{location}/own'")
    spark.sql("CREATE TABLE own_files.managed (x int) USING parquet")
    with pytest.raises(ValueError, match="would delete its files"):
        drop_table(spark, "own_files.managed")
