"""Tokenized documents as compressed files, in the order of their ids.

The documents are sorted over the cluster. Each task tokenizes its share, appends an end id to every document, and writes
segments: the ids of some million tokens' worth of whole documents, coded by ``range_coder``, with the documents' ids and
lengths. Spark stores the segments as Parquet, so a lost task leaves no half-written files, and readers may skip segments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from freshet.llm.byte_pairs import default_vocabulary, encode_texts
from freshet.llm.range_coder import compress, decompress
from freshet.llm.tables import documents
from freshet.session import new_run_dir

SEGMENT_IDS = 2_000_000
END_OF_DOCUMENT = 0


def write_token_files(docs: DataFrame, location: str, id_column: str = "doc_id", text_column: str = "text",
                      vocabulary: str | None = None, segment_ids: int = SEGMENT_IDS) -> None:
    """Tokenize documents and write them to ``location``, a new folder, in ascending order of ``id_column``.

    Null ids come first, and repeated ids are ordered by text. A null or empty text is a document of one end id. Other
    columns are ignored. An empty table gives files without segments.
    """
    path = vocabulary or default_vocabulary()

    end = np.array([END_OF_DOCUMENT], np.uint32)

    def segment(shard: int, before: int, names: list, ids: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{
            "shard": shard, "before": before, "documents": names, "lengths": [len(x) + 1 for x in ids],
            "ids": compress(np.concatenate([part for x in ids for part in (x, end)]))}], schema=arrow)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before, size = TaskContext.get().partitionId(), 0, 0
        names, ids = [], []
        for batch in batches:
            for name, found in zip(batch.column(0), encode_texts(batch.column(1), path)):
                names.append(name.as_py())
                ids.append(found)
                size += len(found) + 1
                if size >= segment_ids:
                    yield segment(shard, before, names, ids)
                    before, size, names, ids = before + size, 0, [], []
        if ids:
            yield segment(shard, before, names, ids)

    kind = docs.schema[id_column].dataType
    schema = StructType([
        StructField("shard", IntegerType()), StructField("before", LongType()), StructField("documents", ArrayType(kind)),
        StructField("lengths", ArrayType(LongType())), StructField("ids", BinaryType())])
    ordered = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).repartitionByRange(
        "id").sortWithinPartitions("id", "text")
    arrow = pa.schema([("shard", pa.int32()), ("before", pa.int64()),
                       ("documents", pa.list_(ordered.select("id").limit(0).toArrow().schema.field(0).type)),
                       ("lengths", pa.list_(pa.int64())), ("ids", pa.binary())])
    ordered.mapInArrow(segments, schema).write.option("compression", "uncompressed").parquet(location)


def read_token_files(spark: SparkSession, location: str, id_column: str = "doc_id") -> DataFrame:
    """Read files back: per document its id, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``n_tokens`` counts the end id. ``ids`` are little-endian unsigned 32-bit numbers. Damaged blocks fail the read.
    """
    stored = spark.read.parquet(location)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                names, lengths = one.column(2).flatten(), one.column(3).flatten().to_numpy()
                ids = decompress(one.column(4)[0].as_py())
                ends = np.cumsum(lengths)
                data = pa.Array.from_buffers(pa.large_binary(), len(names), [
                    None, pa.py_buffer(np.append(0, ends) * 4), pa.py_buffer(ids)]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(one.column(0)[0], len(names)), names, pa.array(one.column(1)[0].as_py() + ends - lengths),
                     pa.array(lengths), data], ["shard", id_column, "start", "n_tokens", "ids"])

    schema = StructType([
        StructField("shard", IntegerType()), StructField(id_column, stored.schema["documents"].dataType.elementType),
        StructField("start", LongType()), StructField("n_tokens", LongType()), StructField("ids", BinaryType())])
    columns = ["shard", "before", "documents", "lengths", "ids"]
    # One row for each task that wrote, so there are few.
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda n, x: n + x)
    shards = stored.groupBy("shard").agg(F.sum(total).alias("size"))
    firsts = shards.select("shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("first"))
    return (stored.select(columns).mapInArrow(texts, schema).join(F.broadcast(firsts), "shard")
            .select(id_column, (F.col("start") + F.col("first")).alias("start"), "n_tokens", "ids"))


def stored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, read them back, and return where each lies, with a checksum of its ids."""
    location = f"{new_run_dir(spark, 'token_files')}/ids"
    write_token_files(documents(spark, root), location)
    return read_token_files(spark, location).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
