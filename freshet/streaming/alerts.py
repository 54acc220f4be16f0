"""Alert states as streams, whatever the order in which samples and events arrive.

Both streams re-evaluate from the first time that a micro-batch touches, with
the batch rules of ``operators.alerts``, and write the states as newer
versions; readers take the newest version of each. A breaching run may have
begun before that time, so the evaluation starts at the last healthy sample
before it. When samples arrive in order this covers the new ones only.

Every table is tagged with the batch id, so a batch that runs again replaces
its own output, and a restarted query goes on from the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from freshet.functions.time import epoch_seconds, floor_seconds
from freshet.operators.alerts import NO_DATA, NORMAL, alert_states, distinct_samples, threshold_alert
from freshet.operators.decode import classify_event_changes
from freshet.sources.schemas import ALERT_SAMPLES, ALERT_STATES
from freshet.streaming.batches import BATCH, latest_per_key, read_batches, write_batch
from freshet.streaming.ingest import first_reads

SERIES = ["rule", "series"]


def stream_alert_states(samples: DataFrame, rules: DataFrame, location: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Start the alert state stream of samples under a static rule table; read it with ``read_alert_states``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(distinct_samples(batch), f"{location}/samples", batch_id)
        stored = read_batches(spark, f"{location}/samples", ALERT_SAMPLES, with_batch=True)
        touched = stored.where(F.col(BATCH) == batch_id).groupBy(*SERIES).agg(F.min("eval_ts").alias("_first"))
        # Whether a sample is healthy depends on its value alone, so any version of its state will do.
        healthy = (
            read_batches(spark, f"{location}/states", ALERT_STATES, with_batch=True)
            .where((F.col(BATCH) < batch_id) & F.col("state").isin(NORMAL, NO_DATA))
            .join(touched, SERIES).where(F.col("eval_ts") < F.col("_first"))
            .groupBy(*SERIES).agg(F.max("eval_ts").alias("_healthy"))
        )
        since = touched.join(healthy, SERIES, "left")
        history = stored.where(F.col(BATCH) <= batch_id).join(since, SERIES).where(
            F.col("_healthy").isNull() | (F.col("eval_ts") >= F.col("_healthy")))
        states = alert_states(history.select(*ALERT_SAMPLES.fieldNames()), rules).join(touched, SERIES)
        write_batch(states.where(F.col("eval_ts") >= F.col("_first")).select(*ALERT_STATES.fieldNames()),
                    f"{location}/states", batch_id)

    return (
        samples.writeStream.queryName("alert_states")
        .foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_alert_states(spark: SparkSession, location: str) -> DataFrame:
    """The state of every sample so far."""
    versions = read_batches(spark, f"{location}/states", ALERT_STATES, with_batch=True)
    return latest_per_key(versions, [*SERIES, "eval_ts"]).select(*ALERT_STATES.fieldNames())


# The live flatline alert.

TICK_COUNTS = StructType([StructField("tick", TimestampType(), True), StructField("value", LongType(), True)])
FLATLINE = StructType([
    StructField("tick", TimestampType(), True),
    StructField("value", LongType(), True),
    StructField("state", StringType(), True),
    StructField("severity", StringType(), True),
])


class FlatlineAlert:
    """The flatline rule over a minute grid ``[first_tick, last_tick]``, silent minutes included, under ``location``."""

    def __init__(self, spark: SparkSession, location: str, rule: dict, first_tick: str, last_tick: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.rule = rule
        self.step_s = int(rule["interval_s"])
        self.first = epoch_seconds(first_tick)
        self.last = epoch_seconds(last_tick)

    def _alerts(self) -> DataFrame:
        return read_batches(self.spark, f"{self.location}/alerts", FLATLINE, with_batch=True)

    def process(self, messages: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` body over event messages: count the new ones, then evaluate the ticks they touch."""
        new = first_reads(messages, batch_id, f"{self.location}/messages", classify_event_changes).where("accepted")
        write_batch(self._tick_counts(new), f"{self.location}/tick_counts", batch_id)
        oldest, newest = new.agg(F.unix_seconds(F.min("_ingested_at")), F.unix_seconds(F.max("_ingested_at"))).first()
        done = self._evaluated(batch_id)
        if newest is None:
            self._evaluate(batch_id, done + self.step_s, done)
            return
        # Rows to come may still add to the newest row's own tick; earlier ones are taken as complete for now.
        complete = min(self.last, (newest - 1) // self.step_s * self.step_s)
        touched = -(-oldest // self.step_s) * self.step_s
        self._evaluate(batch_id, min(touched, done + self.step_s), max(done, complete))

    def finish(self) -> None:
        """Evaluate every remaining tick up to the end of the grid, once the stream has stopped."""
        last_batch = self._alerts().agg(F.max(BATCH)).first()[0]
        batch_id = 0 if last_batch is None else last_batch + 1
        self._evaluate(batch_id, self._evaluated(batch_id) + self.step_s, self.last)

    def _evaluated(self, batch_id: int) -> int:
        """The last tick that batches before ``batch_id`` have evaluated."""
        newest = self._alerts().where(F.col(BATCH) < batch_id).agg(F.unix_seconds(F.max("tick"))).first()[0]
        return self.first - self.step_s if newest is None else newest

    def _tick_counts(self, rows: DataFrame) -> DataFrame:
        t = F.col("_ingested_at")
        floor = floor_seconds(t, self.step_s)
        step = F.make_dt_interval(secs=F.lit(self.step_s))
        on_tick = t == floor
        close = F.when(on_tick, floor).otherwise(floor + step)
        ticks = F.explode(F.when(on_tick, F.array(close, close + step)).otherwise(F.array(close)))
        return rows.select(ticks.alias("tick")).groupBy("tick").agg(F.count(F.lit(1)).alias("value"))

    def _evaluate(self, batch_id: int, start: int, end: int) -> None:
        """Write the states of the ticks from ``start`` to ``end``."""
        start = max(start, self.first)
        earlier = latest_per_key(self._alerts().where(
            (F.col(BATCH) < batch_id) & (F.unix_seconds("tick") < start)), ["tick"])
        healthy = earlier.where(F.col("state") == NORMAL).agg(F.unix_seconds(F.max("tick"))).first()[0]
        grid = self.spark.range(self.first if healthy is None else healthy, end + 1, self.step_s).select(
            F.timestamp_seconds("id").alias("tick"))
        counts = (
            read_batches(self.spark, f"{self.location}/tick_counts", TICK_COUNTS, with_batch=True)
            .where(F.col(BATCH) <= batch_id).groupBy("tick").agg(F.sum("value").alias("value"))
        )
        values = grid.join(counts.hint("merge"), "tick", "left").select("tick", F.coalesce("value", F.lit(0)).alias("value"))
        states = threshold_alert(values, "tick", self.rule["comparator"], self.rule["threshold"],
                                 int(self.rule["pending_s"]), self.rule["severity"])
        write_batch(states.where(F.unix_seconds("tick") >= start), f"{self.location}/alerts", batch_id)

    def start(self, messages: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        return (
            messages.writeStream.queryName("flatline_alert")
            .foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def read(self) -> DataFrame:
        """The alert states evaluated so far, one row per tick."""
        return latest_per_key(self._alerts(), ["tick"]).select(*FLATLINE.fieldNames())
