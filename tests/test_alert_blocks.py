"""Alert states in time blocks equal a sample-by-sample replay of the rule, across block edges."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from freshet.operators.alerts import FIRING, NO_DATA, NORMAL, PENDING, evaluate_states

THRESHOLD, PENDING_S = 10.0, 180
START = datetime(2026, 1, 14, 23, 0, 0)


def replay(samples):
    """Plain replay over one series' samples in time order: (time, value) -> (time, state, transition)."""
    out, run_start, previous = [], None, None
    for ts, value in samples:
        if value is None:
            state, run_start = NO_DATA, None
        elif value <= THRESHOLD:
            state, run_start = NORMAL, None
        else:
            run_start = run_start or ts
            state = PENDING if (ts - run_start).total_seconds() < PENDING_S else FIRING
        transition = state != NORMAL if previous is None else state != previous
        out.append((ts, state, transition))
        previous = state
    return out


def made_up_series(seed: int, n: int):
    """Samples made up for the test: long breaching runs, healthy and missing samples, gaps between samples."""
    rng = random.Random(seed)
    rows, ts, breaching = [], START, rng.random() < 0.5
    for _ in range(n):
        if rng.random() < 0.15:
            breaching = not breaching
        roll = rng.random()
        value = None if roll < 0.05 else (20.0 if breaching else 5.0)
        rows.append((ts, value))
        ts += timedelta(seconds=60 * rng.choice([1, 1, 1, 2, 7]))
    return rows


def test_blocked_states_equal_a_plain_replay(spark):
    series = {f"s{i}": made_up_series(i, 300) for i in range(4)}
    series["all_breach"] = [(START + timedelta(minutes=m), 50.0) for m in range(120)]
    rows = [(name, ts, value) for name, samples in series.items() for ts, value in samples]
    df = spark.createDataFrame(rows, "series string, eval_ts timestamp, value double")
    breach = F.when(F.col("value").isNull(), F.lit(None).cast("boolean")).otherwise(F.col("value") > F.lit(THRESHOLD))
    expected = sorted((name, *r) for name, samples in series.items() for r in replay(samples))
    runs = [(block_s, evaluate_states(df, ["series"], "eval_ts", breach, F.lit(PENDING_S), block_s=block_s))
            for block_s in (300, 3600, 86_400, 10**9)]
    for label, got in runs:
        actual = sorted(tuple(r) for r in got.select("series", "eval_ts", "state", "transition").collect())
        assert actual == expected, label
