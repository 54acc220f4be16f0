"""Repeated passages, found by hashing every three consecutive lines across all documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.tables import documents

WINDOW_LINES = 3


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        window_lines: int = WINDOW_LINES) -> DataFrame:
    """Remove lines that repeat an earlier passage of ``window_lines`` lines or more, and repeated shorter texts.

    Texts are cut at line feeds, and every ``window_lines`` consecutive lines are one window, as is the whole of a
    shorter text; windows of blank lines only (white space, carriage returns included) don't count. Where a window occurs
    more than once, in one document or several, the occurrence in the smallest id, and there the first, stays; the lines
    that later ones cover are removed. So each removed line is still present in an earlier place.

    Returns one row per input row: ``id_column``; ``text_column`` without the removed lines; ``n_lines``;
    ``removed``, an array of (start, end) line numbers from 0, end excluded.
    A null text stays null, with 0 lines. Ids are expected to be unique: rows repeated in full stay alike, and rows
    without an id stay as they are. Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"),
                       F.split(F.col(text_column).cast("string"), "\n", -1).alias("lines"))
    places = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("lines") - window_lines))
    # Two 64-bit hashes, so that among any number of windows different ones are not taken for equal.
    window = F.transform(places, lambda i: F.slice("lines", i + 1, window_lines))
    windows = (rows.where(F.col("id").isNotNull() & F.col("lines").isNotNull())
               .select("id", F.posexplode(window).alias("line", "window"))
               .where(F.array_join("window", "").rlike(r"\S"))
               .select("id", "line", F.xxhash64("window").alias("a"), F.xxhash64(F.lit(1), "window").alias("b")))
    first = windows.groupBy("a", "b").agg(F.min(F.struct("id", "line")).alias("first"), F.count("*").alias("n"))
    later = (windows.join(first.where("n > 1"), ["a", "b"]).where(F.struct("id", "line") > F.col("first"))
             .groupBy("id").agg(F.array_sort(F.collect_set("line")).alias("covered")))
    # Windows that touch or overlap become one span; a document's windows are no more than its lines.
    spans = later.select("id", F.expr(f"""
        aggregate(covered, cast(array() as array<struct<start: int, end: int>>), (spans, line) ->
            if(size(spans) > 0 and line <= spans[size(spans) - 1].end,
               concat(slice(spans, 1, size(spans) - 1),
                      array(struct(spans[size(spans) - 1].start as start, line + {window_lines} as end))),
               concat(spans, array(struct(line as start, line + {window_lines} as end)))))""").alias("removed"))
    kept = F.expr("""
        flatten(transform(sequence(0, size(removed)), i -> slice(lines,
            if(i = 0, 0, removed[i - 1].end) + 1,
            greatest(0, if(i = size(removed), size(lines), removed[i].start) - if(i = 0, 0, removed[i - 1].end)))))""")
    return rows.join(spans, "id", "left").select(
        F.col("id").alias(id_column),
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias(text_column),
        F.greatest(F.size("lines"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.expr("transform(removed, x -> struct(x.start as start, least(x.end, size(lines)) as end))"), F.expr("cast(array() as array<struct<start: int, end: int>>)")).alias("removed"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return drop_repeated_lines(documents(spark, root))
