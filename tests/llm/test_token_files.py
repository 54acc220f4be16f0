"""Coded ids and token files: exact round trips, and damage that doesn't go unnoticed."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from freshet.llm.byte_pairs import default_vocabulary
from freshet.llm.range_coder import BLOCK_IDS, DamagedBlock, compress, decompress
from freshet.llm.token_files import read_token_files, write_token_files
from freshet.session import new_run_dir

RANDOM = np.random.default_rng(4)


@pytest.mark.parametrize("ids", [
    [], [0], [2**28 - 1], [7] * 5000, range(3000), RANDOM.integers(0, 50_000, BLOCK_IDS), RANDOM.integers(0, 2**28, 4000),
    RANDOM.zipf(1.3, BLOCK_IDS + 1) % 50_000, np.tile(RANDOM.integers(0, 300, 40), 100), np.repeat([0, 65_535], 3000),
])
def test_ids_survive_coding(ids):
    ids = np.array(ids, np.int64)
    assert np.array_equal(decompress(compress(ids)), ids)


def test_predictable_ids_take_little_room():
    ids = np.tile(RANDOM.integers(0, 50_000, 100), 200)
    assert len(compress(ids)) < len(ids) * 4 / 8
    assert len(compress(np.full(20_000, 9))) < 800


def test_damage_is_noticed():
    data = compress(RANDOM.integers(0, 50_000, 3000))
    changed = bytearray(data)
    changed[len(data) // 2] ^= 1
    for damaged in (bytes(changed), data[:-2], data[:20], b"", b"text" + data[4:]):
        with pytest.raises(DamagedBlock):
            decompress(damaged)


def stored(spark, docs, segment_ids):
    location = f"{new_run_dir(spark, 'test')}/ids"
    write_token_files(docs, location, segment_ids=segment_ids)
    return location


@pytest.mark.parametrize("segment_ids", [1, 50, 2_000_000])
def test_files_hold_all_documents_in_order(spark, docs_of, clashing, segment_ids):
    texts = [(i * 7 % 60, f"text {i}, " * (i % 9)) for i in range(60)] + [(100, None), (101, ""), (102, "many words " * 20_000),
                                                                        (103, "a<|endoftext|>b")]
    library, start, expected = Tokenizer.from_file(default_vocabulary()), 0, []
    for i, text in sorted(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    docs = clashing(docs_of(texts)).repartition(5)
    found = read_token_files(spark, stored(spark, docs, segment_ids))
    assert sorted(map(tuple, found.select("doc_id", "start", "n_tokens", F.crc32("ids")).collect())) == expected


def test_repeated_and_missing_ids_and_empty_tables(spark, docs_of):
    found = read_token_files(spark, stored(spark, docs_of([(None, "b"), (3, "a"), (3, "a"), (None, None)]), 1)).collect()
    assert sorted(r.start for r in found) == [0, 1, 3, 5] and [r.doc_id for r in sorted(found, key=lambda r: r.start)] == [
        None, None, 3, 3]
    assert read_token_files(spark, stored(spark, docs_of([]), 1)).count() == 0


def test_damaged_files_fail_the_read(spark, docs_of):
    rows = spark.read.parquet(stored(spark, docs_of(["some words"]), 1)).withColumn(
        "ids", F.expr("concat(substring(ids, 1, 12), unhex('00'), substring(ids, 14))"))
    location = f"{new_run_dir(spark, 'test')}/ids"
    rows.write.parquet(location)
    with pytest.raises(PythonException, match="DamagedBlock"):
        read_token_files(spark, location).collect()
