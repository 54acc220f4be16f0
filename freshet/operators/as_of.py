"""Facts joined with what was true at their time.

A fact belongs to the period of its key that holds its time. Joined on the key alone, a key with a large share of the facts
would be one task, and each of its facts would meet every period it ever had. Time is therefore cut into blocks, and the join
runs on key and block: first the periods meet the few blocks in which their key has facts, then the facts meet the
periods of their own block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_MS = 86_400_000
# Facts without a key match nothing; they are dealt to this many join partitions.
KEYLESS_SHARES = 1000


def join_as_of(facts: DataFrame, periods: DataFrame, key: str, time_ms: Column, values: list[str],
               block_ms: int = BLOCK_MS) -> DataFrame:
    """Add ``values`` of the period with ``valid_from <= time_ms < valid_to`` to each fact; null where there is none.

    ``periods`` of one key don't overlap; times are epoch milliseconds, and a null ``valid_to`` is open. Every fact gives one
    row. ``facts`` are read twice, so pass a stored table.
    """
    timed = facts.withColumn("_time", time_ms).withColumn("_block", F.floor(F.col("_time") / block_ms))
    blocks = timed.where(F.col(key).isNotNull()).select(key, "_block").distinct()
    ends = F.coalesce(F.floor((F.col("valid_to") - 1) / block_ms), F.col("_block"))
    active = periods.join(blocks, key).where(
        (F.floor(F.col("valid_from") / block_ms) <= F.col("_block")) & (F.col("_block") <= ends))

    share = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(*facts.columns), F.lit(KEYLESS_SHARES))).otherwise(0)
    right = active.select(F.col(key).alias("_key"), F.col("_block").alias("_in"), F.lit(0).cast("long").alias("_none"),
                          "valid_from", "valid_to", *values)
    holds = (F.col("valid_from") <= F.col("_time")) & (F.col("valid_to").isNull() | (F.col("_time") < F.col("valid_to")))
    left = timed.withColumn("_share", share.cast("long"))
    matched = left.join(right, (left[key] == right["_key"]) & (left["_block"] == right["_in"])
                        & (left["_share"] == right["_none"]) & holds, "left")
    return matched.select(*[left[c] for c in facts.columns], *values)
