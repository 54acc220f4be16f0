"""Plans that must hold at any size: ranges that reach the scan, and hashing where no sort is needed."""

from __future__ import annotations

import re

import pytest

from freshet.operators.gold import daily_totals
from freshet.operators.versions import active_users, current_gold
from freshet.plans import dashboards, gold, inputs, monitoring, silver
from table_support import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    dashboards.recent_event_count, dashboards.events_per_minute, dashboards.users_per_minute,
    monitoring.flatline_alert, monitoring.throughput_degradation,
])
def test_time_range_reaches_the_scan(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[[^]]*GreaterThanOrEqual\(timestamp,", plan)
    assert re.search(r"PushedFilters: \[[^]]*LessThan\(timestamp,", plan)


def test_daily_totals_hash_the_events(spark):
    assert "SortAggregate" not in plan_of(daily_totals(inputs.counted_activity(spark, data_dir("sf0.001"))))
    assert gold.daily_user_activity(spark, data_dir("sf0.001")).count() > 0


def test_builds_do_not_broadcast_users(spark):
    activity = gold.daily_user_activity(spark, data_dir("sf0.001"))
    assert activity.collect()
    plan = plan_of(activity)
    assert "isFinalPlan=true" in plan and "SortMergeJoin" in plan and "Broadcast" not in plan


def test_compacted_table_reads_the_same_also_after_a_later_build(spark):
    root = data_dir("sf0.001")
    stored = inputs.stored_gold(spark, root)
    compacted = gold.compact_gold_versions(spark, root).select(stored.columns)
    later = stored.limit(20).selectExpr(
        "date", "user_id", "full_name", "email", "total_events + 1 total_events", "last_event_at",
        "_updated_at + interval 90 days _updated_at")
    for extra in (later.limit(0), later):
        whole, small = current_gold(stored.unionByName(extra)), current_gold(compacted.unionByName(extra))
        assert whole.exceptAll(small).count() == 0 and small.exceptAll(whole).count() == 0


def test_open_periods_are_the_active_users(spark):
    root = data_dir("sf0.01")
    current = silver.user_history(spark, root).where("valid_to is null").select("user_id", "full_name", "email")
    users = active_users(inputs.users_silver(spark, root)).select("user_id", "full_name", "email")
    assert sorted(map(str, current.collect())) == sorted(map(str, users.collect()))
