"""Every named job over a table folder, with its reference SQL where one exists.

``JOBS[name](spark, root)`` returns the job's result as a DataFrame.
``REFERENCE_SQL[name]`` is DuckDB SQL over views named after the stored
tables that states the same result independently of the Spark code.
"""

from __future__ import annotations

from freshet.plans import capture, checks, dashboards, engagement, gold, layers, monitoring, repair, silver, streams

JOBS = {
    # Silver ingest and version resolution.
    "users_to_silver": silver.users_to_silver,
    "events_to_silver": silver.events_to_silver,
    "reject_messages": silver.reject_messages,
    "compact_user_versions": silver.compact_user_versions,
    "current_events": silver.current_events,
    "version_conflicts": silver.version_conflicts,
    "user_history": silver.user_history,
    "quarantine_summary": silver.quarantine_summary,
    "compact_event_versions": silver.compact_event_versions,
    "events_with_user_as_of": silver.events_with_user_as_of,
    "quarantine_replay": silver.quarantine_replay,
    "payload_field_profile": silver.payload_field_profile,
    "set_up_layers": layers.set_up_layers,
    # The daily activity table.
    "daily_user_activity": gold.daily_user_activity,
    "gold_full_refresh": gold.gold_full_refresh,
    "gold_incremental": gold.gold_incremental,
    "gold_refresh_and_check": gold.gold_refresh_and_check,
    "gold_backfill": gold.gold_backfill,
    "daily_schedule_replay": gold.daily_schedule_replay,
    "high_water_mark": gold.high_water_mark,
    "events_since_high_water": gold.events_since_high_water,
    "current_gold": gold.current_gold,
    "compact_gold_versions": gold.compact_gold_versions,
    "gold_drift": gold.gold_drift,
    "gold_rebuild_plan": gold.gold_rebuild_plan,
    # Dashboards and manual checks.
    "active_users": dashboards.active_users,
    "list_users": dashboards.list_users,
    "active_user_count": dashboards.active_user_count,
    "layer_counts": dashboards.layer_counts,
    "events_per_minute": dashboards.events_per_minute,
    "users_per_minute": dashboards.users_per_minute,
    "events_per_day": dashboards.events_per_day,
    "recent_event_count": dashboards.recent_event_count,
    "latest_events": dashboards.latest_events,
    "late_arrivals_per_day": dashboards.late_arrivals_per_day,
    "change_counts_by_op": dashboards.change_counts_by_op,
    "duplicate_deliveries": dashboards.duplicate_deliveries,
    "replay_messages": dashboards.replay_messages,
    "activity_summary": dashboards.activity_summary,
    "busiest_user_days": dashboards.busiest_user_days,
    "gold_preview": dashboards.gold_preview,
    "list_activity": dashboards.list_activity,
    "gold_staleness_hours": dashboards.gold_staleness_hours,
    # Data quality.
    "check_gold_not_null": checks.check_gold_not_null,
    "check_staging_not_null": checks.check_staging_not_null,
    "null_rows": checks.null_rows,
    "check_unique": checks.check_unique,
    "orphan_events": checks.orphan_events,
    "reconcile_counts": checks.reconcile_counts,
    # Alerts and service levels.
    "flatline_alert": monitoring.flatline_alert,
    "staleness_alert": monitoring.staleness_alert,
    "freshness_slo": monitoring.freshness_slo,
    "alert_states": monitoring.alert_states,
    "last_series_value": monitoring.last_series_value,
    "ingest_batch_report": monitoring.ingest_batch_report,
    "consumer_lag": monitoring.consumer_lag,
    "lag_slo": monitoring.lag_slo,
    "throughput_degradation": monitoring.throughput_degradation,
    "latency_slo": monitoring.latency_slo,
    "approx_latency_quantiles": monitoring.approx_latency_quantiles,
    "approx_daily_active_users": monitoring.approx_daily_active_users,
    "error_budget": monitoring.error_budget,
    # Capture, routing and legacy feeds.
    "snapshot_to_changes": capture.snapshot_to_changes,
    "diff_to_changes": capture.diff_to_changes,
    "documents_to_changes": capture.documents_to_changes,
    "publish_changes": capture.publish_changes,
    "route_changes": capture.route_changes,
    "snapshot_reconcile": capture.snapshot_reconcile,
    "legacy_users_to_silver": capture.legacy_users_to_silver,
    "legacy_events_to_silver": capture.legacy_events_to_silver,
    # Streams.
    "stream_users_to_silver": streams.stream_users_to_silver,
    "stream_events_to_silver": streams.stream_events_to_silver,
    "stream_throughput": streams.stream_throughput,
    "stream_user_throughput": streams.stream_user_throughput,
    "stream_alert_states": streams.stream_alert_states,
    "stream_dedup_events": streams.stream_dedup_events,
    "stream_flatline_alert": streams.stream_flatline_alert,
    "stream_daily_activity": streams.stream_daily_activity,
    # Engagement and repairs.
    "user_sessions": engagement.user_sessions,
    "weekly_retention": engagement.weekly_retention,
    "recover_lost_changes": repair.recover_lost_changes,
    "erase_deleted_users": repair.erase_deleted_users,
}

REFERENCE_SQL = {
    "users_to_silver": silver.USERS_TO_SILVER_SQL,
    "events_to_silver": silver.EVENTS_TO_SILVER_SQL,
    "reject_messages": silver.REJECT_MESSAGES_SQL,
    "compact_user_versions": silver.COMPACT_USER_VERSIONS_SQL,
    "current_events": silver.CURRENT_EVENTS_SQL,
    "version_conflicts": silver.VERSION_CONFLICTS_SQL,
    "user_history": silver.USER_HISTORY_SQL,
    "quarantine_summary": silver.QUARANTINE_SUMMARY_SQL,
    "compact_event_versions": silver.COMPACT_EVENT_VERSIONS_SQL,
    "events_with_user_as_of": silver.EVENTS_WITH_USER_AS_OF_SQL,
    "quarantine_replay": silver.QUARANTINE_REPLAY_SQL,
    "payload_field_profile": silver.PAYLOAD_FIELD_PROFILE_SQL,
    "set_up_layers": layers.SET_UP_LAYERS_SQL,
    "daily_user_activity": gold.DAILY_USER_ACTIVITY_SQL,
    "gold_full_refresh": gold.GOLD_FULL_REFRESH_SQL,
    "gold_incremental": gold.GOLD_INCREMENTAL_SQL,
    "gold_refresh_and_check": gold.GOLD_REFRESH_AND_CHECK_SQL,
    "gold_backfill": gold.GOLD_BACKFILL_SQL,
    "high_water_mark": gold.HIGH_WATER_MARK_SQL,
    "events_since_high_water": gold.EVENTS_SINCE_HIGH_WATER_SQL,
    "current_gold": gold.CURRENT_GOLD_SQL,
    "compact_gold_versions": gold.CURRENT_GOLD_SQL,
    "gold_drift": gold.GOLD_DRIFT_SQL,
    "gold_rebuild_plan": gold.GOLD_REBUILD_PLAN_SQL,
    "active_users": dashboards.ACTIVE_USERS_QUERY_SQL,
    "list_users": dashboards.LIST_USERS_SQL,
    "active_user_count": dashboards.ACTIVE_USER_COUNT_SQL,
    "layer_counts": dashboards.LAYER_COUNTS_SQL,
    "events_per_minute": dashboards.EVENTS_PER_MINUTE_SQL,
    "users_per_minute": dashboards.USERS_PER_MINUTE_SQL,
    "events_per_day": dashboards.EVENTS_PER_DAY_SQL,
    "recent_event_count": dashboards.RECENT_EVENT_COUNT_SQL,
    "latest_events": dashboards.LATEST_EVENTS_SQL,
    "late_arrivals_per_day": dashboards.LATE_ARRIVALS_PER_DAY_SQL,
    "change_counts_by_op": dashboards.CHANGE_COUNTS_BY_OP_SQL,
    "duplicate_deliveries": dashboards.DUPLICATE_DELIVERIES_SQL,
    "replay_messages": dashboards.REPLAY_MESSAGES_SQL,
    "activity_summary": dashboards.ACTIVITY_SUMMARY_SQL,
    "busiest_user_days": dashboards.BUSIEST_USER_DAYS_SQL,
    "gold_preview": dashboards.GOLD_PREVIEW_SQL,
    "list_activity": dashboards.LIST_ACTIVITY_SQL,
    "gold_staleness_hours": dashboards.GOLD_STALENESS_HOURS_SQL,
    "check_gold_not_null": checks.CHECK_GOLD_NOT_NULL_SQL,
    "check_staging_not_null": checks.CHECK_STAGING_NOT_NULL_SQL,
    "null_rows": checks.NULL_ROWS_SQL,
    "check_unique": checks.CHECK_UNIQUE_SQL,
    "orphan_events": checks.ORPHAN_EVENTS_SQL,
    "reconcile_counts": checks.RECONCILE_COUNTS_SQL,
    "flatline_alert": monitoring.FLATLINE_ALERT_SQL,
    "staleness_alert": monitoring.STALENESS_ALERT_SQL,
    "freshness_slo": monitoring.FRESHNESS_SLO_SQL,
    "alert_states": monitoring.ALERT_STATES_SQL,
    "last_series_value": monitoring.LAST_SERIES_VALUE_SQL,
    "ingest_batch_report": monitoring.INGEST_BATCH_REPORT_SQL,
    "consumer_lag": monitoring.CONSUMER_LAG_SQL,
    "lag_slo": monitoring.LAG_SLO_SQL,
    "throughput_degradation": monitoring.THROUGHPUT_DEGRADATION_SQL,
    "latency_slo": monitoring.LATENCY_SLO_SQL,
    "error_budget": monitoring.ERROR_BUDGET_SQL,
    "route_changes": capture.ROUTE_CHANGES_SQL,
    "diff_to_changes": capture.DIFF_TO_CHANGES_SQL,
    "snapshot_reconcile": capture.SNAPSHOT_RECONCILE_SQL,
    "legacy_users_to_silver": capture.LEGACY_USERS_TO_SILVER_SQL,
    "legacy_events_to_silver": capture.LEGACY_EVENTS_TO_SILVER_SQL,
    "stream_users_to_silver": streams.STREAM_USERS_TO_SILVER_SQL,
    "stream_events_to_silver": streams.STREAM_EVENTS_TO_SILVER_SQL,
    "stream_throughput": streams.STREAM_THROUGHPUT_SQL,
    "stream_user_throughput": streams.STREAM_USER_THROUGHPUT_SQL,
    "stream_alert_states": streams.STREAM_ALERT_STATES_SQL,
    "stream_flatline_alert": streams.STREAM_FLATLINE_ALERT_SQL,
    "stream_daily_activity": streams.STREAM_DAILY_ACTIVITY_SQL,
    "user_sessions": engagement.USER_SESSIONS_SQL,
    "weekly_retention": engagement.WEEKLY_RETENTION_SQL,
    "recover_lost_changes": repair.RECOVER_LOST_CHANGES_SQL,
    "erase_deleted_users": repair.ERASE_DELETED_USERS_SQL,
}

# Columns holding JSON text, compared as parsed JSON.
JSON_COLUMNS = {
    "events_to_silver": ("metadata",),
    "current_events": ("metadata",),
    "stream_events_to_silver": ("metadata",),
    "compact_event_versions": ("metadata",),
    "snapshot_to_changes": ("key", "value"),
    "diff_to_changes": ("before", "after"),
    "documents_to_changes": ("key", "value"),
    "publish_changes": ("key", "value"),
}
