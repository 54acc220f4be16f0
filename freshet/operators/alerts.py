"""Alert rules: threshold, Normal / Pending / Firing states, and the alert queries behind them.

A rule compares a series value with a threshold (``lt`` or ``gt``). A breach
that lasts ``pending_s`` seconds fires; one healthy sample resets it; a
missing value (NoData) also ends a breaching run. States are computed with
window functions over day blocks of each ``(rule, series)``, with one carried
summary row per series and day, so neither a long history nor a series with a
large share of the samples sits in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.functions.time import epoch_seconds, epoch_ts, floor_seconds, hour_boundaries, tick_range

NORMAL, PENDING, FIRING, NO_DATA = "Normal", "Pending", "Firing", "NoData"


def breaching(value: Column, comparator: Column, threshold: Column) -> Column:
    """True when ``value`` breaches ``threshold`` under ``comparator`` (``lt`` or ``gt``); null for a null value."""
    return F.when(comparator == F.lit("lt"), value < threshold).when(comparator == F.lit("gt"), value > threshold)


def evaluate_states(samples: DataFrame, keys: Sequence[str], time_col: str, breach: Column, pending_s: Column,
                    block_s: int = 86_400) -> DataFrame:
    """Add ``state`` and ``transition`` to samples of one or more series.

    ``breach`` is true, false or null (no data). A healthy or missing sample is
    a reset; the breaching samples after a reset form one run, and the first
    time of its run decides between Pending and Firing.

    Each series is cut into blocks of ``block_s`` seconds that are windowed in
    parallel, so a series holding a large share of the samples is spread over
    many tasks. What crosses a block boundary is carried by one summary row per
    series and block (ordered per series, one row per block): the start of the
    run still open when the block begins, and the state of the block's last
    sample for the next block's first transition.
    """
    t = F.col(time_col)
    series_block = [*keys, "_block"]
    in_block = Window.partitionBy(*series_block).orderBy(time_col)
    df = samples.withColumn("_breach", breach).withColumn("_block", F.floor(F.unix_seconds(t) / F.lit(block_s)))
    reset_time = F.when(~F.coalesce(F.col("_breach"), F.lit(False)), t)
    df = df.withColumn("_reset", F.max(reset_time).over(in_block.rowsBetween(Window.unboundedPreceding, 0)))
    # Start of a run that begins inside the block: its first breaching sample after the reset.
    df = df.withColumn("_local_start", F.min(F.when(F.col("_breach"), t)).over(Window.partitionBy(*series_block, "_reset")))

    last = F.max_by(F.struct(t.alias("_t"), "_breach", "_reset", "_local_start", pending_s.alias("_pending")), t)
    blocks = df.groupBy(*series_block).agg(
        F.min(t).alias("_first"), F.max(reset_time).alias("_block_reset"), last.alias("_last"),
    )
    by_block = Window.partitionBy(*keys).orderBy("_block")
    # Run open after a block with a reset: it started at the block's last run start,
    # or at the next block's first sample when the block ends healthy or missing.
    open_after = F.when(
        F.col("_block_reset").isNotNull(),
        F.when(F.col("_last._breach") & F.col("_last._reset").isNotNull(), F.col("_last._local_start"))
        .otherwise(F.lead("_first").over(by_block)),
    )
    carried_start = F.coalesce(
        F.last("_open_after", ignorenulls=True).over(by_block.rowsBetween(Window.unboundedPreceding, -1)),
        F.min("_first").over(Window.partitionBy(*keys)),
    )
    end = F.col("_last")
    end_start = _run_start(end["_breach"], end["_reset"], F.col("_carried_start"), end["_local_start"])
    end_state = _state(end["_breach"], F.unix_seconds(end["_t"]) - F.unix_seconds(end_start), end["_pending"])
    carried = (
        blocks.withColumn("_open_after", open_after)
        .withColumn("_carried_start", carried_start)
        .withColumn("_end_state", end_state)
        .select(*series_block, "_carried_start", F.lag("_end_state").over(by_block).alias("_state_before"))
    )
    df = df.join(carried, series_block, "left")
    run_start = _run_start(F.col("_breach"), F.col("_reset"), F.col("_carried_start"), F.col("_local_start"))
    df = df.withColumn("state", _state(F.col("_breach"), F.unix_seconds(t) - F.unix_seconds(run_start), pending_s))
    previous = F.coalesce(F.lag("state").over(in_block), F.col("_state_before"))
    transition = F.when(previous.isNull(), F.col("state") != F.lit(NORMAL)).otherwise(F.col("state") != previous)
    return df.withColumn("transition", transition).drop(
        "_breach", "_block", "_reset", "_local_start", "_carried_start", "_state_before")


def _run_start(breach: Column, reset: Column, carried_start: Column, local_start: Column) -> Column:
    """First time of a breaching sample's run: carried in when no reset precedes it in its block."""
    return F.when(breach, F.when(reset.isNull(), carried_start).otherwise(local_start))


def _state(breach: Column, elapsed_s: Column, pending_s: Column) -> Column:
    return (
        F.when(breach.isNull(), F.lit(NO_DATA))
        .when(~breach, F.lit(NORMAL))
        .when(elapsed_s < pending_s, F.lit(PENDING))
        .otherwise(F.lit(FIRING))
    )


def distinct_samples(samples: DataFrame) -> DataFrame:
    """Rows equal in ``(rule, series, eval_ts)`` are copies of one sample."""
    return samples.dropDuplicates(["rule", "series", "eval_ts"])


def alert_states(samples: DataFrame, rules: DataFrame) -> DataFrame:
    """Replay rules over a history of samples: one row per distinct sample with state and transition."""
    joined = distinct_samples(samples).join(rules, "rule", "inner")
    breach = breaching(F.col("value"), F.col("comparator"), F.col("threshold"))
    states = evaluate_states(joined, ["rule", "series"], "eval_ts", breach, F.col("pending_s"))
    return states.select("rule", "series", "eval_ts", "value", "state", "severity", "transition")


def last_series_value(samples: DataFrame) -> DataFrame:
    """Per series: the latest evaluation time, its value (maybe null), and the latest non-null value."""
    distinct = distinct_samples(samples)
    return distinct.groupBy("rule", "series").agg(
        F.max("eval_ts").alias("last_eval_ts"),
        F.max_by("value", "eval_ts").alias("last_value"),
        F.max_by("value", F.when(F.col("value").isNotNull(), F.col("eval_ts"))).alias("last_not_null"),
    )


def trailing_minute_counts(rows: DataFrame, time_col: str, ticks: DataFrame, tick_col: str = "tick") -> DataFrame:
    """Per tick T of a one-minute grid: rows with ``time_col`` in ``[T - 60 s, T]``, 0 when none.

    A row counts at the tick that closes its minute and, when it lies exactly
    on a minute, also at the next one. Rows are mapped to their ticks and
    counted, then the tick grid is left-joined so silent minutes get 0.
    """
    t = F.col(time_col)
    floor = floor_seconds(t, 60)
    on_minute = t == floor
    close = F.when(on_minute, floor).otherwise(floor + F.make_dt_interval(mins=F.lit(1)))
    tick_of = F.explode(
        F.when(on_minute, F.array(close, close + F.make_dt_interval(mins=F.lit(1)))).otherwise(F.array(close))
    )
    counts = rows.select(tick_of.alias(tick_col)).groupBy(tick_col).agg(F.count(F.lit(1)).alias("value"))
    return ticks.join(counts, tick_col, "left").select(tick_col, F.coalesce(F.col("value"), F.lit(0)).alias("value"))


def threshold_alert(series: DataFrame, tick_col: str, comparator: str, threshold: float, pending_s: int,
                    severity: str) -> DataFrame:
    """States of one series of ``(tick, value)`` under one rule."""
    breach = breaching(F.col("value"), F.lit(comparator), F.lit(threshold))
    one = series.withColumn("_series", F.lit(1))
    states = evaluate_states(one, ["_series"], tick_col, breach, F.lit(pending_s))
    return states.select(tick_col, "value", "state", F.lit(severity).alias("severity"))


def rule_of(rules: DataFrame, name: str) -> dict:
    """One rule's settings as a dict (the rule table is a handful of rows)."""
    row = rules.where(F.col("rule") == name).first()
    if row is None:
        raise ValueError(f"alert rule {name!r} is not defined")
    return row.asDict()


def gold_staleness(gold_current: DataFrame, now: Column) -> DataFrame:
    """One row: hour boundaries from the newest ``last_event_at`` to ``now``; the epoch when empty."""
    latest = F.coalesce(F.max("last_event_at"), epoch_ts())
    return gold_current.agg(hour_boundaries(latest, now).alias("value"))


def version_intervals(gold: DataFrame, tie_order: Sequence[Column]) -> DataFrame:
    """Validity intervals of the daily activity table's versions with the newest event they hold.

    Each version is valid from its ``_updated_at`` until the key's next one
    (``_until``, null while current); tied versions of one build resolve as
    ``current_gold`` does. Versions are collapsed to one row per distinct
    interval, at most (number of builds)^2 rows, so what is later spread over
    a tick grid does not grow with the table.
    """
    key = ["date", "user_id"]
    per_build = (
        gold.withColumn("_r", F.row_number().over(Window.partitionBy(*key, "_updated_at").orderBy(*tie_order)))
        .where(F.col("_r") == 1)
        .select(*key, "_updated_at", "last_event_at")
    )
    valid_until = F.lead("_updated_at").over(Window.partitionBy(*key).orderBy("_updated_at"))
    return (
        per_build.withColumn("_until", valid_until)
        .groupBy("_updated_at", "_until")
        .agg(F.max("last_event_at").alias("_latest"))
    )


def spread_over_ticks(intervals: DataFrame, spark, first: str, last: str, step_s: int, tick_col: str) -> DataFrame:
    """Per tick of the grid ``first..last`` every ``step_s``: the max ``_latest`` of the intervals
    ``[_updated_at, _until)`` that cover it (null when none).

    Each interval becomes the range of tick indices it covers, computed in
    exact microseconds, and is exploded over that range only.
    """
    first_us = epoch_seconds(first) * 1_000_000
    step_us = step_s * 1_000_000
    n_last = (epoch_seconds(last) - epoch_seconds(first)) // step_s
    start = F.unix_micros(F.col("_updated_at")) - F.lit(first_us)
    until = F.unix_micros(F.col("_until")) - F.lit(first_us)
    lo = F.greatest(F.ceil(start / F.lit(step_us)), F.lit(0)).cast("bigint")
    hi = F.least(F.coalesce(F.ceil(until / F.lit(step_us)) - F.lit(1), F.lit(n_last)), F.lit(n_last)).cast("bigint")
    covered = intervals.select(lo.alias("_lo"), hi.alias("_hi"), "_latest").where(F.col("_lo") <= F.col("_hi"))
    per_tick = (
        covered.select(F.explode(F.sequence("_lo", "_hi")).alias("_i"), "_latest")
        .groupBy("_i")
        .agg(F.max("_latest").alias("latest"))
    )
    grid = tick_range(spark, first, last, step_s, tick_col).select(
        tick_col, ((F.unix_micros(F.col(tick_col)) - F.lit(first_us)) / F.lit(step_us)).cast("bigint").alias("_i")
    )
    return grid.join(per_tick, "_i", "left").select(tick_col, "latest")


def staleness_over_ticks(gold: DataFrame, spark, first: str, last: str, step_s: int, tick_col: str,
                         tie_order: Sequence[Column]) -> DataFrame:
    """Per tick: staleness in hour boundaries of the table as it stood at the tick."""
    latest = spread_over_ticks(version_intervals(gold, tie_order), spark, first, last, step_s, tick_col)
    return latest.select(
        tick_col, hour_boundaries(F.coalesce(F.col("latest"), epoch_ts()), F.col(tick_col)).alias("value")
    )
