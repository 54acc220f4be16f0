"""Packing of tokenized documents into training sequences of a fixed length: best-two-fit.

A sequence is filled greedily, each time with the longest piece that fits. If a gap stays, its smallest piece may give
way to two unpacked pieces that fill the widened gap more tightly. Only lengths matter for this, so the free lengths
are the bits of one number, and the tightest pair is found by a few shifts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, IntegerType, StructField, StructType

from freshet.llm.blocks import text_blocks
from freshet.llm.byte_pairs import byte_pairs, default_vocabulary
from freshet.llm.tables import documents, free_name, written

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 200_000
END_OF_DOCUMENT = 0


def token_pieces(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 capacity: int = SEQUENCE_TOKENS, vocabulary: str | None = None) -> DataFrame:
    """Tokenize documents, end each with id 0, and cut those longer than ``capacity``.

    The first piece of a cut document takes what is left over, so the others are full. Returns one row per piece:
    ``id_column``, ``piece`` (from 0), ``start`` (ids of the document before it), ``length`` and ``ids``
    (little-endian unsigned 32-bit). A null or empty text is a piece of one id.
    """
    path = vocabulary or default_vocabulary()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(path)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                ids, bounds = pairs.encode(block)
                ended = np.insert(ids, bounds[1:], END_OF_DOCUMENT).astype("<u4")
                first = bounds[:-1] + np.arange(len(bounds) - 1)
                sizes = np.diff(bounds) + 1
                parts = -(-sizes // capacity)
                rows = np.repeat(np.arange(len(sizes)), parts)
                piece = np.arange(len(rows)) - np.repeat(np.cumsum(parts) - parts, parts)
                end = sizes[rows] - (parts[rows] - 1 - piece) * capacity
                start = np.where(piece == 0, 0, end - capacity)
                places = np.append(first[rows] + start, len(ended)) * 4
                data = pa.Array.from_buffers(
                    pa.large_binary(), len(rows), [None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(ended)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(sizes)).take(pa.array(rows)),
                     pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(end - start, pa.int64()),
                     data.cast(pa.binary())],
                    [id_column, "piece", "start", "length", "ids"])

    schema = StructType([
        StructField(id_column, docs.schema[id_column].dataType), StructField("piece", IntegerType()),
        StructField("start", LongType()), StructField("length", LongType()), StructField("ids", BinaryType())])
    return docs.select(F.col(id_column), F.col(text_column).cast("string")).mapInArrow(pieces, schema)


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece, and its place there. Lengths are from 1 to ``capacity``."""
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    for row, length in enumerate(lengths.tolist()):
        waiting[length].append(row)
    free = sum(1 << length for length, rows in enumerate(waiting) if rows)
    mirrored = sum(1 << (capacity - length) for length, rows in enumerate(waiting) if rows)
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def take(length: int) -> int:
        nonlocal free, mirrored
        row = waiting[length].pop()
        if not waiting[length]:
            free ^= 1 << length
            mirrored ^= 1 << (capacity - length)
        return row

    def tightest_pair(room: int, above: int) -> tuple[int, int] | None:
        """Two waiting lengths with the largest sum up to ``room``, if that is over ``above``."""
        for total in range(room, above, -1):
            fits = free & (mirrored >> (capacity - total))
            if total % 2 == 0 and len(waiting[total // 2]) == 1:
                fits &= ~(1 << total // 2)
            if fits:
                longer = fits.bit_length() - 1
                return longer, total - longer
        return None

    sequence = 0
    while free:
        gap, packed = capacity, []
        while fitting := free & ((2 << gap) - 1):
            length = fitting.bit_length() - 1
            packed.append((length, take(length)))
            gap -= length
        if gap:
            length, row = packed[-1]
            pair = tightest_pair(gap + length, length)
            if pair:
                packed.pop()
                packed += [(x, take(x)) for x in pair]
                waiting[length].append(row)
                free |= 1 << length
                mirrored |= 1 << (capacity - length)
        place = 0
        for length, row in packed:
            sequences[row], offsets[row] = sequence, place
            place += length
        sequence += 1
    return sequences, offsets


def pack(pieces: DataFrame, length_column: str = "length", capacity: int = SEQUENCE_TOKENS,
         group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    The pieces are dealt at random to groups of about ``group_pieces``, each packed by one task. A group leaves at
    most a few sequences partly filled among many thousands. Columns of these two names are replaced; an empty table
    gives an empty one.
    """
    pieces = written(pieces.drop("sequence_id", "offset"), "packing")
    groups = max(1, -(-pieces.count() // group_pieces))
    group = free_name(pieces, "group")
    dealt = pieces.withColumn(group, F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))

    def packed(key: tuple, rows: pa.Table) -> pa.Table:
        sequences, offsets = best_two_fit(rows[length_column].to_numpy(), capacity)
        return (rows.drop_columns([group])
                .append_column("sequence_id", pa.array(sequences * groups + key[0].as_py(), pa.int64()))
                .append_column("offset", pa.array(offsets, pa.int64())))

    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return dealt.groupBy(group).applyInArrow(packed, schema)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of up to 2048 tokens, with a checksum of each piece's ids."""
    return packed_texts(documents(spark, root))


def packed_texts(docs: DataFrame) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids in place of the ids."""
    pieces = token_pieces(docs)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
