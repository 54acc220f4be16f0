"""Which fields, of which JSON types, the rows and documents in change messages have.

Decoding turns a missing field into a default, so a renamed or retyped field goes unnoticed in silver. The profile reads the
fields that are there, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.functions.json import json_type
from freshet.operators.decode import MESSAGE_KEY


def type_name(value: Column) -> Column:
    """``object``, ``array``, ``string``, ``boolean``, ``null`` or ``number``."""
    kind = F.regexp_extract(json_type(value), "^[A-Z]+", 0)
    names = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    expr = F
    for variant, name in names.items():
        expr = expr.when(kind == variant, name)
    return expr.otherwise("number")


def image_fields(classified: DataFrame) -> DataFrame:
    """``topic``, ``timestamp`` and ``fields`` (name and type) of every accepted message that carries an object, each once.

    ``classified`` comes from a decoder asked for the image. Values are left behind before copies are dropped.
    """
    entries = F.map_entries(F.try_variant_get("_image", "$", "map<string, variant>"))
    fields = F.transform(entries, lambda e: F.struct(e["key"].alias("field"), type_name(e["value"]).alias("json_type")))
    return (classified.select(*MESSAGE_KEY, "_message_ts", "_reject", fields.alias("fields")).dropDuplicates(MESSAGE_KEY)
            .where(F.col("_reject").isNull() & F.col("fields").isNotNull())
            .select(F.col("_topic").alias("topic"), F.col("_message_ts").alias("timestamp"), "fields"))


def field_profile(images: DataFrame) -> DataFrame:
    """Per topic, field and type: ``messages`` that have it, their ``share`` of the topic's, and the first and last time."""
    # A field without a name stands for the message itself, so one pass counts both.
    each = images.select("topic", "timestamp", F.explode(F.array_append("fields", F.struct(
        F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("json_type")))).alias("one"))
    counts = each.groupBy("topic", "one.field", "one.json_type").agg(
        F.count("*").alias("messages"), F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at"))
    total = F.max(F.when(F.col("field").isNull(), F.col("messages"))).over(Window.partitionBy("topic"))
    return counts.withColumn("share", F.col("messages") / total).where(F.col("field").isNotNull()).select(
        "topic", "field", "json_type", "messages", "share", "first_at", "last_at")
