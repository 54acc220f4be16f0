"""Visits and retention against brute force; repairs that leave nothing to repair and change nothing else."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from freshet.functions.time import ts_lit
from freshet.operators.engagement import user_visits, weekly_retention
from freshet.operators.repair import deleted_users, missing_versions, named_rows, without_names
from freshet.operators.versions import active_users, current_users
from freshet.plans import inputs
from freshet.sources.schemas import SILVER_USERS, USER_SNAPSHOTS
from table_support import data_dir

START = datetime(2026, 1, 5, tzinfo=timezone.utc)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("gap_s", [1, 7, 1800])
def test_visits_equal_a_walk_through_each_users_events(spark, gap_s):
    rng = random.Random(gap_s)
    events = [(min(rng.randrange(12), 3), rng.randrange(400) * gap_s * 250_000, rng.choice(["purchase", "Purchase", None]))
              for _ in range(600)]
    expected, last = {}, {}
    for user, at, kind in sorted(events, key=lambda e: e[:2]):
        if user not in last or at - last[user][1] > gap_s * 1_000_000:
            last[user] = [at, at, 0, 0]
            expected[user, at] = last[user]
        last[user][1:] = at, last[user][2] + 1, last[user][3] + (kind == "purchase")
    table = spark.createDataFrame(events + [(None, 5, "purchase"), (1, None, "purchase")], "user_id long, at long, event_type string")
    found = user_visits(table.withColumn("timestamp", F.timestamp_micros("at")), gap_s).select(
        "user_id", F.unix_micros("started_at"), F.unix_micros("ended_at"), "events", "purchases")
    assert rows(found) == Counter((user, *visit) for (user, _), visit in expected.items())
    assert len(expected) > 4


def test_retention_counts_a_user_once_a_week_and_no_week_before_sign_up(spark):
    signed_up = spark.createDataFrame([(1, START), (2, START + timedelta(days=6, hours=23)), (3, START + timedelta(days=7))],
                                      "user_id long, signed_up_at timestamp")
    days = [(1, 0), (1, 1), (1, 15), (2, 14), (2, 20), (3, 0), (3, 21), (4, 8), (None, 8)]
    events = spark.createDataFrame([(user, START + timedelta(days=day)) for user, day in days], "user_id long, timestamp timestamp")
    monday = START.date()
    assert rows(weekly_retention(signed_up, events)) == Counter([
        (monday, 0, 2, 1, 0.5), (monday, 2, 2, 2, 1.0), (monday + timedelta(days=7), 2, 1, 1, 1.0)])
    assert weekly_retention(signed_up.limit(0), events).isEmpty()
    assert isinstance(weekly_retention(signed_up, events).first().cohort_week, date)


def silver_rows(spark, *values):
    """Made-up silver rows from (user, name, version, offset, deleted)."""
    table = spark.createDataFrame(values, "user_id long, full_name string, _version long, _seq long, is_deleted int")
    return table.select(*[
        F.col(f.name) if f.name in table.columns else
        (ts_lit("1970-01-01 00:00:00") if f.name == "updated_at" else F.lit("" if f.name == "email" else None)).cast(f.dataType).alias(f.name)
        for f in SILVER_USERS])


def test_a_repair_matches_the_export_once_and_later_changes_win(spark):
    taken_at, at_ms = "2026-01-05 00:00:00", int(START.timestamp() * 1000)
    silver = silver_rows(
        spark, (1, "same", 5, 9, 0), (2, "old", at_ms, 9, 0), (3, "newer", at_ms + 1, 2, 0), (4, "gone", 5, 3, 0),
        (5, "", 7, 3, 1), (6, "", 7, 3, 1), (7, "", at_ms + 9, 3, 1))
    names = [(1, "same"), (2, "new"), (3, "older"), (6, "back"), (7, "deleted since"), (8, None), (8, None), (None, "no id")]
    export = spark.createDataFrame([(START, user, name, None, None, None) for user, name in names], USER_SNAPSHOTS)
    added = missing_versions(silver, export, taken_at)
    assert added.columns == silver.columns
    assert {(r.user_id, r.full_name, r.is_deleted, r._op) for r in added.collect()} == {
        (2, "new", 0, "r"), (4, "", 1, "d"), (6, "back", 0, "r"), (8, "", 0, "r")}
    repaired = silver.unionByName(added)
    assert missing_versions(repaired, export, taken_at).isEmpty()
    later = repaired.unionByName(silver_rows(spark, (2, "latest", at_ms + 1, 0, 0), (4, "here again", at_ms + 1, 0, 0)))
    assert {r.user_id: r.full_name for r in active_users(later).collect()} == {
        1: "same", 2: "latest", 3: "newer", 4: "here again", 6: "back", 8: ""}
    assert missing_versions(silver, export.limit(0), taken_at).where("is_deleted = 0").isEmpty()


def test_erasing_leaves_no_name_of_a_deleted_user_and_all_else_as_it_was(spark):
    silver = inputs.users_silver(spark, data_dir("odd")).cache()
    users = deleted_users(silver)
    erased = without_names(silver, users).cache()
    assert named_rows(silver, "held").join(users, "user_id").count() > 0
    assert named_rows(erased, "held").join(users, "user_id").isEmpty()
    assert rows(deleted_users(erased)) == rows(users)
    assert rows(active_users(erased)) == rows(active_users(silver))
    others = [c for c in silver.columns if c not in ("full_name", "email")]
    assert rows(erased.select(others)) == rows(silver.select(others))
    kept = users.select("user_id")
    assert rows(erased.join(kept, "user_id", "left_anti")) == rows(silver.join(kept, "user_id", "left_anti"))


def test_users_inserted_again_keep_their_names_and_nulls_stay(spark):
    silver = silver_rows(spark, (1, "a", 1, 1, 0), (1, "", 2, 2, 1), (1, "b", 3, 3, 0), (2, " ", 1, 4, 0), (2, None, 2, 5, 1))
    assert rows(named_rows(silver, "held")) == Counter({(1, 2): 1, (2, 1): 1})
    erased = without_names(silver, deleted_users(silver))
    assert rows(erased.select("user_id", "full_name")) == Counter([(1, "a"), (1, ""), (1, "b"), (2, ""), (2, None)])
    assert current_users(erased).count() == 2
