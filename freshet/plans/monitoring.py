"""Alert and service-level jobs over a table folder."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.time import tick_range
from freshet.operators import alerts, slo
from freshet.operators.decode import counted_events
from freshet.operators.versions import gold_order
from freshet.plans import inputs
from freshet.plans.dashboards import staleness_hours_sql
from freshet.plans.silver import EVENTS_TO_SILVER_SQL
from freshet.sources.tables import read_table

FLATLINE_RULE = "throughput_flatline"
STALENESS_RULE = "gold_staleness"


def _rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "alert_rules")


def _inserts(spark: SparkSession, root: str) -> DataFrame:
    return inputs.events_silver(spark, root).where(F.col("_op") == "c")


def flatline_over(spark: SparkSession, events_silver: DataFrame, rules: DataFrame, start: str, end: str) -> DataFrame:
    """The throughput flatline rule evaluated every interval from ``start`` to ``end`` on silver events."""
    rule = alerts.rule_of(rules, FLATLINE_RULE)
    ticks = tick_range(spark, start, end, int(rule["interval_s"]), "tick")
    values = alerts.trailing_minute_counts(events_silver.select("_ingested_at"), "_ingested_at", ticks, "tick")
    return alerts.threshold_alert(
        values, "tick", rule["comparator"], rule["threshold"], int(rule["pending_s"]), rule["severity"],
    )


def flatline_alert(spark: SparkSession, root: str, start: str = "2026-01-14 09:00:00",
                   end: str = "2026-01-14 15:00:00") -> DataFrame:
    """Throughput flatline alert every minute over a period: fires after two silent minutes."""
    return flatline_over(spark, inputs.events_arrived(spark, root, start, end, 60), _rules(spark, root), start, end)


def staleness_ticks(spark: SparkSession, root: str, start: str, end: str, step_s: int) -> DataFrame:
    """Staleness of the daily activity table as it stood at each tick."""
    return alerts.staleness_over_ticks(inputs.stored_gold(spark, root), spark, start, end, step_s, "tick", gold_order())


def staleness_alert(spark: SparkSession, root: str, start: str = "2026-01-24 00:00:00",
                    end: str = "2026-01-28 00:00:00") -> DataFrame:
    """Gold staleness alert every thirty minutes against the table as it stood at each tick."""
    rule = alerts.rule_of(_rules(spark, root), STALENESS_RULE)
    values = staleness_ticks(spark, root, start, end, int(rule["interval_s"]))
    return alerts.threshold_alert(
        values, "tick", rule["comparator"], rule["threshold"], int(rule["pending_s"]), rule["severity"],
    )


def freshness_slo(spark: SparkSession, root: str, start: str = "2026-01-06 00:00:00",
                  end: str = "2026-01-27 00:00:00") -> DataFrame:
    """Freshness objective per day: staleness at most 25 hours for 99.9 % of half-hour ticks."""
    return slo.freshness_per_day(staleness_ticks(spark, root, start, end, 1800))


def alert_states(spark: SparkSession, root: str) -> DataFrame:
    """Replay the alert rules over the history of metric samples."""
    return alerts.alert_states(read_table(spark, root, "alert_samples"), _rules(spark, root))


def last_series_value(spark: SparkSession, root: str) -> DataFrame:
    """Each alert series reduced to its last value and its last non-null value."""
    return alerts.last_series_value(read_table(spark, root, "alert_samples"))


def ingest_batch_report(spark: SparkSession, root: str, timeout_s: int = 120) -> DataFrame:
    """Per load wave: rows, latency from first event to last ingestion, rate and timeout flag."""
    return slo.ingest_batch_report(inputs.events_silver(spark, root), timeout_s)


def _lag(spark: SparkSession, root: str) -> DataFrame:
    messages = inputs.user_log(spark, root).unionByName(inputs.event_log(spark, root))
    return slo.consumer_lag(read_table(spark, root, "consumer_offsets"), messages)


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Lag of the silver consumer groups at every sampled commit."""
    return _lag(spark, root)


def lag_slo(spark: SparkSession, root: str) -> DataFrame:
    """Lag objective per consumer partition: share of samples under 5,000 and sustained breaches."""
    return slo.lag_slo(_lag(spark, root))


def throughput_degradation(spark: SparkSession, root: str, first_minute: str = "2026-01-14 00:00:00",
                           last_minute: str = "2026-01-14 23:59:00", ratio: float = 0.2) -> DataFrame:
    """Minutes whose ingest count is below a fifth of the trailing hour's average."""
    # The last minute is counted whole, and the first needs the hour before it.
    until = str(datetime.fromisoformat(last_minute) + timedelta(seconds=59))
    events = inputs.events_arrived(spark, root, first_minute, until, 3600)
    return slo.throughput_degradation(spark, events, first_minute, last_minute, ratio)


def latency_slo(spark: SparkSession, root: str, first_day: str = "2026-01-05", last_day: str = "2026-02-03") -> DataFrame:
    """Latency objective per day: share of inserts in silver within ten seconds, and the exact p99."""
    return slo.latency_slo(slo.in_days(_inserts(spark, root), first_day, last_day))


def approx_latency_quantiles(spark: SparkSession, root: str, first_day: str = "2026-01-05",
                             last_day: str = "2026-02-03") -> DataFrame:
    """Approximate daily latency quantiles with bounded memory per day."""
    return slo.approx_latency_quantiles(slo.in_days(_inserts(spark, root), first_day, last_day))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct users with counted events per day."""
    return slo.approx_daily_active_users(counted_events(inputs.events_silver(spark, root)))


def error_budget(spark: SparkSession, root: str, first_day: str = "2026-01-05", last_day: str = "2026-02-03",
                 fresh_start: str = "2026-01-06 00:00:00", fresh_end: str = "2026-01-27 00:00:00") -> DataFrame:
    """Weekly use of the latency (1 %) and freshness (0.1 %) error budgets."""
    inserts = slo.latency_seconds(slo.in_days(_inserts(spark, root), first_day, last_day))
    latency = slo.error_budget(slo.weekly_totals(inserts, "timestamp", F.col("latency_s") >= 10), "latency", 0.99)
    staleness = staleness_ticks(spark, root, fresh_start, fresh_end, 1800)
    freshness = slo.error_budget(slo.weekly_totals(staleness, "tick", ~(F.col("value") <= 25)), "freshness", 0.999)
    return latency.unionByName(freshness)


# Reference SQL (DuckDB) over views named after the stored tables. Alert runs
# are stated through the last healthy sample before each sample, not through
# run numbers as in the Spark code.


def _utc(text: str) -> str:
    return f"TIMESTAMPTZ '{text}+00'"


def _day(column: str) -> str:
    return f"CAST(timezone('UTC', {column}) AS DATE)"


def flatline_sql(first: str, last: str) -> str:
    return f"""
WITH rule AS (SELECT * FROM alert_rules WHERE rule = 'throughput_flatline'),
     ticks AS (SELECT unnest(generate_series({_utc(first)}, {_utc(last)}, INTERVAL 1 MINUTE)) AS tick),
     ev AS (SELECT _ingested_at AS t FROM ({EVENTS_TO_SILVER_SQL})),
     vals AS (SELECT tick, count(ev.t) AS value FROM ticks
              LEFT JOIN ev ON ev.t BETWEEN tick - INTERVAL 60 SECOND AND tick GROUP BY tick),
     b AS (SELECT vals.*, CASE WHEN rule.comparator = 'lt' THEN value < rule.threshold ELSE value > rule.threshold END AS breach,
                  rule.pending_s, rule.severity FROM vals, rule),
     h AS (SELECT *, max(CASE WHEN NOT breach THEN tick END) OVER (ORDER BY tick ROWS UNBOUNDED PRECEDING) AS last_ok FROM b),
     f AS (SELECT *, coalesce(last_ok + INTERVAL 1 MINUTE, {_utc(first)}) AS run_start FROM h)
SELECT tick, value,
       CASE WHEN NOT breach THEN 'Normal' WHEN epoch(tick) - epoch(run_start) < pending_s THEN 'Pending' ELSE 'Firing' END AS state,
       severity
FROM f
"""


FLATLINE_ALERT_SQL = flatline_sql("2026-01-14 09:00:00", "2026-01-14 15:00:00")


def staleness_sql(first: str, last: str, step: str) -> str:
    """Per tick: staleness of the daily activity table as it stood at the tick."""
    return f"""
WITH ticks AS (SELECT unnest(generate_series({_utc(first)}, {_utc(last)}, INTERVAL {step})) AS tick),
     at_tick AS (SELECT t.tick, g.* FROM ticks t JOIN user_activity_daily g ON g._updated_at <= t.tick
              QUALIFY row_number() OVER (PARTITION BY t.tick, g.date, g.user_id ORDER BY g._updated_at DESC,
                  g.total_events DESC NULLS LAST, g.last_event_at DESC NULLS LAST, g.full_name DESC NULLS LAST,
                  g.email DESC NULLS LAST) = 1),
     latest AS (SELECT t.tick, max(a.last_event_at) AS latest FROM ticks t LEFT JOIN at_tick a ON a.tick = t.tick GROUP BY t.tick)
SELECT tick, {staleness_hours_sql('latest', 'tick')} AS value FROM latest
"""


STALENESS_ALERT_SQL = f"""
SELECT tick, value, CASE WHEN value > 25 THEN 'Firing' ELSE 'Normal' END AS state, 'high' AS severity
FROM ({staleness_sql('2026-01-24 00:00:00', '2026-01-28 00:00:00', '30 MINUTE')})
"""

_FRESHNESS_TICKS_SQL = staleness_sql("2026-01-06 00:00:00", "2026-01-27 00:00:00", "30 MINUTE")

FRESHNESS_SLO_SQL = f"""
SELECT date, ticks, fresh_ticks, fresh_ticks / ticks AS fresh_share, fresh_ticks / ticks >= 0.999 AS met FROM (
    SELECT {_day('tick')} AS date, count(*) AS ticks, count(*) FILTER (WHERE value <= 25) AS fresh_ticks
    FROM ({_FRESHNESS_TICKS_SQL}) GROUP BY 1
)
"""

ALERT_STATES_SQL = """
WITH s AS (SELECT DISTINCT ON (rule, series, eval_ts) * FROM alert_samples),
     j AS (SELECT s.*, r.pending_s, r.severity,
                  CASE WHEN s.value IS NULL THEN NULL WHEN r.comparator = 'lt' THEN s.value < r.threshold
                       WHEN r.comparator = 'gt' THEN s.value > r.threshold END AS breach
           FROM s JOIN alert_rules r USING (rule)),
     h AS (SELECT *, max(CASE WHEN breach IS DISTINCT FROM true THEN eval_ts END)
                      OVER (PARTITION BY rule, series ORDER BY eval_ts ROWS UNBOUNDED PRECEDING) AS last_ok FROM j),
     f AS (SELECT *, min(CASE WHEN breach THEN eval_ts END) OVER (PARTITION BY rule, series, last_ok) AS run_start FROM h),
     st AS (SELECT *, CASE WHEN breach IS NULL THEN 'NoData' WHEN NOT breach THEN 'Normal'
                           WHEN epoch(eval_ts) - epoch(run_start) < pending_s THEN 'Pending' ELSE 'Firing' END AS state
            FROM f)
SELECT rule, series, eval_ts, value, state, severity,
       coalesce(state <> lag(state) OVER (PARTITION BY rule, series ORDER BY eval_ts), state <> 'Normal') AS transition
FROM st
"""

LAST_SERIES_VALUE_SQL = """
WITH s AS (SELECT DISTINCT ON (rule, series, eval_ts) * FROM alert_samples)
SELECT l.rule, l.series, l.eval_ts AS last_eval_ts, l.value AS last_value, nn.value AS last_not_null
FROM (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY rule, series ORDER BY eval_ts DESC) = 1) l
LEFT JOIN (SELECT * FROM s WHERE value IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY rule, series ORDER BY eval_ts DESC) = 1) nn USING (rule, series)
"""

INGEST_BATCH_REPORT_SQL = f"""
SELECT wave, "rows", first_event_at, last_ingested_at, latency_s,
       CASE WHEN latency_s <> 0 THEN "rows" / latency_s END AS rows_per_s, latency_s > 120 AS timed_out
FROM (
    SELECT wave, count(*) AS "rows", min("timestamp") AS first_event_at, max(_ingested_at) AS last_ingested_at,
           CAST(epoch(max(_ingested_at)) - epoch(min("timestamp")) AS BIGINT) AS latency_s
    FROM (SELECT *, CASE WHEN json_valid(metadata) AND json_type(metadata, '$.wave') IN ('BIGINT', 'UBIGINT')
                         THEN CAST(json_extract_string(metadata, '$.wave') AS BIGINT) END AS wave
          FROM ({EVENTS_TO_SILVER_SQL}) WHERE _op = 'c' AND event_type = 'stress_test')
    WHERE wave IS NOT NULL GROUP BY wave
)
"""

CONSUMER_LAG_SQL = """
WITH s AS (SELECT DISTINCT ON (group_id, topic, "partition", sampled_at) * FROM consumer_offsets),
     m AS (SELECT topic, "partition", "offset", "timestamp" FROM user_change_log
           UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM event_change_log),
     e AS (SELECT s.group_id, s.topic, s."partition", s.sampled_at, any_value(s.committed_offset) AS committed_offset,
                  coalesce(max(m."offset") + 1, 0) AS end_offset
           FROM s LEFT JOIN m ON m.topic = s.topic AND m."partition" = s."partition" AND m."timestamp" <= s.sampled_at
           GROUP BY 1, 2, 3, 4)
SELECT group_id, topic, "partition", sampled_at, end_offset, committed_offset,
       CASE WHEN committed_offset IS NULL THEN end_offset ELSE end_offset - committed_offset END AS lag
FROM e
"""

LAG_SLO_SQL = f"""
WITH l AS ({CONSUMER_LAG_SQL}),
     h AS (SELECT *, max(CASE WHEN NOT lag > 5000 THEN sampled_at END)
                      OVER (PARTITION BY group_id, topic, "partition" ORDER BY sampled_at ROWS UNBOUNDED PRECEDING) AS last_ok
           FROM l),
     runs AS (SELECT group_id, topic, "partition", last_ok, epoch(max(sampled_at)) - epoch(min(sampled_at)) AS span
              FROM h WHERE lag > 5000 GROUP BY 1, 2, 3, 4),
     br AS (SELECT group_id, topic, "partition", count(*) FILTER (WHERE span > 30) AS breaches FROM runs GROUP BY 1, 2, 3),
     sh AS (SELECT group_id, topic, "partition", count(*) AS samples, count(*) FILTER (WHERE lag < 5000) AS good
            FROM l GROUP BY 1, 2, 3)
SELECT group_id, topic, "partition", samples, good, good / samples AS good_share, good / samples >= 0.99 AS met,
       coalesce(breaches, 0) AS breaches
FROM sh LEFT JOIN br USING (group_id, topic, "partition")
"""

THROUGHPUT_DEGRADATION_SQL = f"""
WITH mins AS (SELECT unnest(generate_series({_utc('2026-01-13 23:00:00')}, {_utc('2026-01-14 23:59:00')},
                                            INTERVAL 1 MINUTE)) AS minute),
     c AS (SELECT date_trunc('minute', _ingested_at) AS minute, count(*) AS n FROM ({EVENTS_TO_SILVER_SQL}) GROUP BY 1),
     d AS (SELECT minute, coalesce(n, 0) AS events FROM mins LEFT JOIN c USING (minute)),
     w AS (SELECT minute, events,
                  avg(events) OVER (ORDER BY minute ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS trailing_avg FROM d)
SELECT minute, events, trailing_avg, trailing_avg > 0 AND events < 0.2 * trailing_avg AS degraded
FROM w WHERE minute >= {_utc('2026-01-14 00:00:00')}
"""

_INSERT_LATENCY_SQL = f"""
SELECT *, CAST(epoch(_ingested_at) - epoch("timestamp") AS BIGINT) AS latency_s FROM ({EVENTS_TO_SILVER_SQL})
WHERE _op = 'c' AND "timestamp" >= {_utc('2026-01-05 00:00:00')} AND "timestamp" < {_utc('2026-02-04 00:00:00')}
"""

LATENCY_SLO_SQL = f"""
SELECT date, events, fast, fast / events AS fast_share, p99_latency_s, fast / events >= 0.99 AS met FROM (
    SELECT {_day('"timestamp"')} AS date, count(*) AS events, count(*) FILTER (WHERE latency_s < 10) AS fast,
           quantile_cont(latency_s, 0.99) AS p99_latency_s
    FROM ({_INSERT_LATENCY_SQL}) GROUP BY 1
)
"""

ERROR_BUDGET_SQL = f"""
SELECT slo, week_start, total, bad, bad / (total * (1 - target)) AS budget_used FROM (
    SELECT 'latency' AS slo, 0.99 AS target, CAST(date_trunc('week', {_day('"timestamp"')}) AS DATE) AS week_start,
           count(*) AS total, count(*) FILTER (WHERE latency_s >= 10) AS bad
    FROM ({_INSERT_LATENCY_SQL}) GROUP BY 1, 2, 3
    UNION ALL
    SELECT 'freshness', 0.999, CAST(date_trunc('week', {_day('tick')}) AS DATE), count(*),
           count(*) FILTER (WHERE NOT value <= 25)
    FROM ({_FRESHNESS_TICKS_SQL}) GROUP BY 1, 2, 3
)
"""
