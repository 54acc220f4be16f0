"""Service-level objectives and ingest monitoring: latency, lag, freshness, error budgets,
throughput degradation and load-wave reports.

Per-series windows (a consumer partition, a minute grid) hold one row per
sample or per minute, so their size follows the time covered rather than the
data volume; raw rows are always aggregated before they reach a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.functions import json as J
from freshet.functions.time import epoch_seconds, floor_to_minute, ts_lit, utc_date, week_start


def latency_seconds(events: DataFrame) -> DataFrame:
    """Adds ``latency_s``: whole seconds from event time to ingestion (negative for bad clocks)."""
    return events.withColumn("latency_s", F.unix_seconds(F.col("_ingested_at")) - F.unix_seconds(F.col("timestamp")))


def in_days(events: DataFrame, first_day: str, last_day: str, column: str = "timestamp") -> DataFrame:
    """Rows whose ``column`` falls on a UTC day in ``[first_day, last_day]``."""
    start = ts_lit(f"{first_day} 00:00:00")
    end = ts_lit(f"{last_day} 00:00:00") + F.make_dt_interval(days=F.lit(1))
    return events.where((F.col(column) >= start) & (F.col(column) < end))


def latency_slo(inserts: DataFrame, limit_s: int = 10, target: float = 0.99) -> DataFrame:
    """Per event day: events, those under ``limit_s``, their share, the exact 99th percentile and whether the target is met."""
    lat = latency_seconds(inserts)
    return (
        lat.groupBy(utc_date(F.col("timestamp")).alias("date"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("latency_s") < limit_s).cast("bigint").alias("fast"),
            F.percentile(F.col("latency_s").cast("double"), 0.99).alias("p99_latency_s"),
        )
        .select(
            "date", "events", "fast", (F.col("fast") / F.col("events")).alias("fast_share"), "p99_latency_s",
            ((F.col("fast") / F.col("events")) >= target).alias("met"),
        )
    )


def approx_latency_quantiles(inserts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per event day: exact count and approximate 0.5, 0.9 and 0.99 latency quantiles.

    ``percentile_approx`` keeps a bounded sketch per group, so memory does not
    grow with the rows of a day; its rank error is at most ``1 / accuracy``.
    """
    lat = latency_seconds(inserts)
    q = F.percentile_approx(F.col("latency_s").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        lat.groupBy(utc_date(F.col("timestamp")).alias("date"))
        .agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
        .select("date", "events", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p90_s"),
                F.col("_q")[2].alias("p99_s"))
    )


def approx_daily_active_users(counted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per event day: approximate number of distinct users (HyperLogLog++, relative error ``rsd``)."""
    return counted.groupBy(utc_date(F.col("timestamp")).alias("date")).agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("users")
    )


def ingest_batch_report(events: DataFrame, timeout_s: int = 120) -> DataFrame:
    """Per load wave: rows, first event time, last ingestion, latency, rows per second and timeout flag.

    Waves are inserts of type ``stress_test`` with an integer ``metadata.wave``.
    A latency of 0 s gives a null rate ("instant").
    """
    wave = J.as_int(J.parse_fields(F.col("metadata"), ["wave"])["wave"])
    waves = events.where((F.col("_op") == "c") & (F.col("event_type") == "stress_test")).withColumn("wave", wave)
    per_wave = waves.where(F.col("wave").isNotNull()).groupBy("wave").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("first_event_at"),
        F.max("_ingested_at").alias("last_ingested_at"),
    )
    latency = F.unix_seconds(F.col("last_ingested_at")) - F.unix_seconds(F.col("first_event_at"))
    return per_wave.withColumn("latency_s", latency).select(
        "wave", "rows", "first_event_at", "last_ingested_at", "latency_s",
        F.when(F.col("latency_s") != 0, F.col("rows") / F.col("latency_s")).alias("rows_per_s"),
        (F.col("latency_s") > timeout_s).alias("timed_out"),
    )


def consumer_lag(offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """Per distinct offset sample: ``end_offset`` (1 + greatest offset produced by ``sampled_at``) and ``lag``.

    An as-of lookup in two levels, so no task sees a whole log partition:

    * messages are reduced to the greatest offset per (topic, partition,
      minute); a running max over those minutes, with the samples placed
      before the messages of their own minute, gives each sample the greatest
      offset of all earlier minutes;
    * the sample's own minute is matched exactly with an equi-join on
      (topic, partition, minute) and a ``timestamp <= sampled_at`` filter.
    """
    samples = offsets.dropDuplicates(["group_id", "topic", "partition", "sampled_at"]).withColumn(
        "_minute", floor_to_minute(F.col("sampled_at"))
    )
    msgs = messages.select("topic", "partition", "offset", "timestamp").withColumn(
        "_minute", floor_to_minute(F.col("timestamp"))
    )
    per_minute = msgs.groupBy("topic", "partition", "_minute").agg(F.max("offset").alias("_max"))
    sample_minutes = samples.select("topic", "partition", "_minute").distinct()
    timeline = per_minute.select("topic", "partition", "_minute", F.lit(1).alias("_kind"), "_max").unionByName(
        sample_minutes.select("topic", "partition", "_minute", F.lit(0).alias("_kind"), F.lit(None).cast("bigint").alias("_max"))
    )
    running = Window.partitionBy("topic", "partition").orderBy("_minute", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    before = (
        timeline.withColumn("_before", F.max("_max").over(running))
        .where(F.col("_kind") == 0)
        .select("topic", "partition", "_minute", "_before")
    )
    same_minute = (
        samples.select("group_id", "topic", "partition", "sampled_at", "_minute")
        .join(msgs, ["topic", "partition", "_minute"], "inner")
        .where(F.col("timestamp") <= F.col("sampled_at"))
        .groupBy("group_id", "topic", "partition", "sampled_at")
        .agg(F.max("offset").alias("_within"))
    )
    joined = samples.join(before, ["topic", "partition", "_minute"], "left").join(
        same_minute, ["group_id", "topic", "partition", "sampled_at"], "left"
    )
    greatest = F.greatest(F.col("_before"), F.col("_within"))
    end_offset = F.coalesce(greatest + F.lit(1), F.lit(0)).cast("bigint")
    lag = F.when(F.col("committed_offset").isNull(), F.col("end_offset")).otherwise(
        F.col("end_offset") - F.col("committed_offset")
    )
    return (
        joined.withColumn("end_offset", end_offset)
        .select("group_id", "topic", "partition", "sampled_at", "end_offset", "committed_offset", lag.alias("lag"))
    )


def lag_slo(lag: DataFrame, limit: int = 5000, target: float = 0.99, breach_s: int = 30) -> DataFrame:
    """Per consumer partition: samples, good samples (lag < limit), share, target met, and sustained breaches.

    A breach is a run of consecutive samples with lag above the limit whose
    last sample is more than ``breach_s`` after its first.
    """
    key = ["group_id", "topic", "partition"]
    order = Window.partitionBy(*key).orderBy("sampled_at")
    high = F.col("lag") > limit
    runs = lag.withColumn("_high", high).withColumn(
        "_run", F.sum(F.when(F.col("_high"), 0).otherwise(1)).over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    breaches = (
        runs.where(F.col("_high"))
        .groupBy(*key, "_run")
        .agg((F.unix_micros(F.max("sampled_at")) - F.unix_micros(F.min("sampled_at"))).alias("_span"))
        .groupBy(*key)
        .agg(F.count_if(F.col("_span") > breach_s * 1_000_000).cast("bigint").alias("breaches"))
    )
    shares = lag.groupBy(*key).agg(
        F.count(F.lit(1)).alias("samples"), F.count_if(F.col("lag") < limit).cast("bigint").alias("good")
    )
    share = F.col("good") / F.col("samples")
    return shares.join(breaches, key, "left").select(
        *key, "samples", "good", share.alias("good_share"), (share >= target).alias("met"),
        F.coalesce(F.col("breaches"), F.lit(0)).cast("bigint").alias("breaches"),
    )


def freshness_per_day(staleness: DataFrame, tick_col: str = "tick", limit_h: int = 25, target: float = 0.999) -> DataFrame:
    """Per calendar day of tick: ticks, fresh ticks (staleness at most ``limit_h``), share, target met."""
    fresh = F.col("value") <= limit_h
    per_day = staleness.groupBy(utc_date(F.col(tick_col)).alias("date")).agg(
        F.count(F.lit(1)).alias("ticks"), F.count_if(fresh).cast("bigint").alias("fresh_ticks")
    )
    share = F.col("fresh_ticks") / F.col("ticks")
    return per_day.select("date", "ticks", "fresh_ticks", share.alias("fresh_share"), (share >= target).alias("met"))


def error_budget(total_bad: DataFrame, slo: str, target: float) -> DataFrame:
    """Per week: ``budget_used`` = bad / (total * (1 - target)) for one objective.

    ``total_bad`` has ``week_start``, ``total`` and ``bad``.
    """
    return total_bad.select(
        F.lit(slo).alias("slo"), "week_start", "total", "bad",
        (F.col("bad") / (F.col("total") * F.lit(1.0 - target))).alias("budget_used"),
    )


def weekly_totals(df: DataFrame, time_col: str, bad: Column) -> DataFrame:
    """Rows and bad rows per week (Monday 00:00 UTC) of ``time_col``."""
    return df.groupBy(week_start(utc_date(F.col(time_col))).alias("week_start")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(bad).cast("bigint").alias("bad")
    )


def throughput_degradation(spark, events: DataFrame, first_minute: str, last_minute: str, ratio: float = 0.2,
                           window_min: int = 60, block_min: int = 1440) -> DataFrame:
    """Per minute of ``[first_minute, last_minute]``: ingest count, mean of the previous
    ``window_min`` minutes (zeros included, also before the range), and a degraded flag.

    Counts are aggregated per minute first and joined to a dense minute grid,
    so the trailing window slides over one row per minute. The grid is cut into
    blocks of ``block_min`` minutes that are windowed in parallel; the last
    ``window_min`` minutes of each block are copied into the next one as its
    lead-in, so every minute still sees its whole trailing hour.
    """
    lead_in = epoch_seconds(first_minute) - window_min * 60
    minutes = (epoch_seconds(last_minute) - lead_in) // 60 + 1
    i = F.col("id")
    block = F.floor(i / F.lit(block_min))
    copies = F.when(i % F.lit(block_min) >= F.lit(block_min - window_min), F.array(block, block + 1)).otherwise(
        F.array(block))
    grid = spark.range(0, minutes).select(
        F.timestamp_seconds(F.lit(lead_in) + i * F.lit(60)).alias("minute"),
        block.alias("_own"),
        F.explode(copies).alias("_block"),
    )
    lo = F.timestamp_seconds(F.lit(lead_in))
    hi = ts_lit(last_minute) + F.make_dt_interval(mins=F.lit(1))
    counts = (
        events.where((F.col("_ingested_at") >= lo) & (F.col("_ingested_at") < hi))
        .groupBy(floor_to_minute(F.col("_ingested_at")).alias("minute"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    dense = grid.join(counts, "minute", "left").select(
        "minute", "_own", "_block", F.coalesce(F.col("events"), F.lit(0)).alias("events"))
    trailing = F.avg("events").over(Window.partitionBy("_block").orderBy("minute").rowsBetween(-window_min, -1))
    out = (
        dense.withColumn("trailing_avg", trailing)
        .where((F.col("_block") == F.col("_own")) & (F.col("minute") >= ts_lit(first_minute)))
    )
    return out.select(
        "minute", "events", "trailing_avg",
        ((F.col("trailing_avg") > 0) & (F.col("events") < F.lit(ratio) * F.col("trailing_avg"))).alias("degraded"),
    )
