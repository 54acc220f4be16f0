"""Near-duplicate documents: a multi-index Hamming join over b-bit MinHash signatures, confirmed on full sets.

A document is the set of its 5-word shingles. Its signature keeps 16 bits of each of 60 minima, cut into 12 chunks
of 5. Two signatures that differ in at most 23 places agree, by the pigeonhole principle, on some chunk but for one
place. So each chunk is indexed five times, each time with one place left out, and every pair within distance 23
meets under some key. Pairs at the least similarity of 0.75 differ in 15 places on average; even beyond the
guaranteed distance they miss every key with a probability of about 6 in a million.

Documents that share a key are gathered in the cell of the smallest id under that key, where their full shingle sets
are compared through an inverted index. Cells return links that span each group, never all pairs, and large cells are
cut into blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.blocks import BASE, LOWER, SpanHasher, mix, powers, text_blocks, words
from freshet.llm.components import connected_components
from freshet.llm.tables import documents, written

SHINGLE_WORDS = 5
CHUNKS = 12
CHUNK_PLACES = 5
CELL_ROWS = 2000
PLACES = 1_000_000

PLACE = powers(0xD6E8FEB86659FD93, SHINGLE_WORDS + 1)[1:]
PERMUTATIONS = powers(0xA0761D6478BD642F, CHUNKS * CHUNK_PLACES + 1)[1:]


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; texts of fewer than five words give one, wordless texts none."""
    for block in text_blocks(column):
        block.data = LOWER[block.data]
        found = words(block)
        hashes = SpanHasher(block.data)(found.starts, found.ends)
        bounds = np.searchsorted(found.rows, np.arange(block.last - block.first + 1))
        whole = max(0, len(hashes) - SHINGLE_WORDS + 1)
        shingles = np.zeros(whole, dtype=np.uint64)
        for i in range(SHINGLE_WORDS if whole else 0):
            shingles += hashes[i:i + whole] * PLACE[i]
        for start, end in zip(bounds[:-1], bounds[1:]):
            n = end - start
            if n >= SHINGLE_WORDS:
                yield np.unique(shingles[start:end - SHINGLE_WORDS + 1])
            elif n:
                yield mix(np.sum(hashes[start:end] * PLACE[:n], keepdims=True) + np.uint64(n))
            else:
                yield hashes[:0]


def index_keys(shingles: np.ndarray) -> np.ndarray:
    """The keys of one signature: each chunk of minima with each one of its places left out."""
    spread = mix(shingles)
    minima = np.full(len(PERMUTATIONS), ~np.uint64(0))
    for i in range(0, len(spread), 4096):
        np.minimum(minima, (spread[None, i:i + 4096] * PERMUTATIONS[:, None]).min(axis=1), out=minima)
    signature = (minima >> np.uint64(48)).reshape(CHUNKS, CHUNK_PLACES) + np.uint64(1)
    keys = np.arange(CHUNKS * CHUNK_PLACES, dtype=np.uint64).reshape(CHUNKS, CHUNK_PLACES)
    for place in range(CHUNK_PLACES):
        seen = np.repeat(signature[:, place:place + 1], CHUNK_PLACES, axis=1)
        seen[:, place] = 0
        keys = mix(keys * np.uint64(BASE) + seen)
    return keys.ravel()


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, keys = [], [], []
        for shingles in shingle_sets(batch.column(1)):
            sizes.append(len(shingles))
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            keys.append(index_keys(shingles).view(np.int64) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(keys, pa.list_(pa.int64()))],
            ["id", "n_shingles", "set_id", "keys"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([s.tobytes() for s in shingle_sets(batch.column(1))], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), sets, batch.column(2)], ["id", "shingles", "is_split"])


class Posting:
    """Inverted index over some shingle sets."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        shingles = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        order = np.argsort(shingles, kind="stable")
        self.shingles = shingles[order]
        self.owners = np.repeat(np.arange(len(sets)), self.sizes)[order]

    def similar(self, shingles: np.ndarray, percent: int) -> np.ndarray:
        """Positions of the sets whose similarity with ``shingles`` is at least ``percent`` hundredths."""
        first = np.searchsorted(self.shingles, shingles, side="left")
        counts = np.searchsorted(self.shingles, shingles, side="right") - first
        shared = np.zeros(len(self.sizes), np.int64)
        ends = np.cumsum(counts)
        # Long near copies share so many shingles that their places are looked up in parts.
        cuts = np.searchsorted(ends, np.arange(PLACES, ends[-1] if len(ends) else 0, PLACES))
        for start, count in zip(np.split(first, cuts), np.split(counts, cuts)):
            places = np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)
            shared += np.bincount(self.owners[places], minlength=len(self.sizes))
        return np.flatnonzero(100 * shared >= percent * (self.sizes + len(shingles) - shared))


def _spanning(posting: Posting, sets: list[np.ndarray], asked: np.ndarray, groups: np.ndarray,
              percent: int) -> Iterator[tuple[int, int]]:
    """Compare the rows ``asked`` with all others; yield a link only where it joins two groups."""
    for i in asked:
        met = np.unique(groups[posting.similar(sets[i], percent)])
        for group in met[met != groups[i]]:
            yield i, group
        groups[np.isin(groups, met)] = groups[i]


def _cell_links(percent: int):
    """Links that span the groups of one block of a cell, and for each row whether it is linked to the cell's hub.

    The hub is compared with all rows first. Only rows that differ from it are then compared with the others, so a
    large group of near copies costs one comparison a row.
    """

    def links(key: tuple, cell: pa.Table) -> pa.Table:
        hub = key[0].as_py()
        ids = cell["id"].to_numpy()
        sets = [np.frombuffer(x, dtype=np.uint64) for x in cell["shingles"].to_pylist()]
        posting = Posting(sets)
        near_hub = np.zeros(len(ids), dtype=bool)
        for i in np.flatnonzero(ids == hub):
            near_hub[posting.similar(sets[i], percent)] = True
        # A group is named by the position of one of its rows.
        groups = np.where(near_hub, np.argmax(near_hub), np.arange(len(ids)))
        joined = list(_spanning(posting, sets, np.flatnonzero(~near_hub), groups, percent))
        a = np.concatenate((ids, ids[[i for i, _ in joined]]))
        b = np.concatenate((np.where(near_hub, hub, ids), ids[[j for _, j in joined]]))
        flags = pa.array([*near_hub.tolist(), *[None] * len(joined)], pa.bool_())
        return pa.table({"hub": pa.array(np.full(len(a), hub)), "a": pa.array(a), "b": pa.array(b),
                         "near_hub": flags})

    return links


def _visitor_links(percent: int):
    """Links between a party of visitors (rows of other blocks that differ from the hub) and a block's own rows."""

    def links(cell: pa.Table) -> pa.Table:
        ids = cell["id"].to_numpy()
        sets = [np.frombuffer(x, dtype=np.uint64) for x in cell["shingles"].to_pylist()]
        near_hub = np.array(cell["near_hub"].to_pylist(), dtype=bool)
        groups = np.where(near_hub, np.argmax(near_hub), np.arange(len(ids)))
        visitors = np.flatnonzero(np.array(cell["visits"].to_pylist(), dtype=bool))
        joined = list(_spanning(Posting(sets), sets, visitors, groups, percent))
        return pa.table({"a": pa.array(ids[[i for i, _ in joined]], pa.int64()),
                         "b": pa.array(ids[[j for _, j in joined]], pa.int64())})

    return links


def meetings(split: DataFrame, cell_rows: int) -> DataFrame:
    """Which rows of large cells meet in which block (``hub``, ``id``, ``blocks``, ``block`` and ``near_hub``).

    Rows that differ from their hub visit all other blocks, in parties of about ``cell_rows``. A block is copied once for
    each party, so not at all where none visits, however many near copies the cell holds.
    """
    visitors = split.where("not near_hub")
    parties = visitors.groupBy("hub").agg(F.ceil(F.count("*") / cell_rows).cast("int").alias("parties"))
    visits = visitors.join(parties, "hub").select(
        "hub", "id", "near_hub", F.lit(True).alias("visits"), F.expr("cast(pmod(xxhash64(id, 1), parties) as int) party"),
        F.expr("explode(filter(sequence(0, blocks - 1), b -> b <> block)) block"))
    hosts = split.join(parties, "hub").select(
        "hub", "id", "near_hub", F.lit(False).alias("visits"), F.expr("explode(sequence(0, parties - 1)) party"), "block")
    return visits.unionByName(hosts)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    percent: int = 75, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Group documents whose 5-word shingle sets have a Jaccard similarity of at least ``percent`` hundredths.

    Words are runs of anything but ASCII white space, with A to Z lower-cased. Returns one row per input row:
    ``id_column``; ``n_shingles``, the size of the set; ``component_id``, the smallest id reachable over links,
    the own id included; ``kept``, true for the row that stands for its group. A text of fewer than five words is
    one shingle. Null, empty and blank texts have no shingles and stay alone. Ids are whole numbers and expected to
    be unique: rows repeated in full get equal results, so a caller that wants one of them drops repeats first. A row
    without an id takes no part: its ``component_id`` is null and it is kept. Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    signed = written(
        rows.mapInArrow(_signatures, "id long, n_shingles long, set_id binary, keys array<long>"), "near_duplicates")

    # Rows with equal sets are one class, named by its smallest id.
    classes = signed.where("id is not null and set_id is not null").groupBy("set_id").agg(F.min("id").alias("id"))
    keyed = (signed.join(classes, ["set_id", "id"], "left_semi")
             .select("id", F.explode("keys").alias("key")))
    hubs = keyed.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    met = keyed.join(hubs.select("key", "hub"), "key").select("hub", "id").distinct()
    cells = written(met, "near_duplicates")

    sizes = cells.groupBy("hub").agg(F.ceil(F.count("*") / cell_rows).cast("int").alias("blocks"))
    placed = cells.join(sizes, "hub").withColumn("block", F.expr("cast(pmod(xxhash64(id), blocks) as int)"))
    # Only the sets of cells of several blocks are compared again, across the blocks.
    compared = placed.groupBy("id").agg(F.max(F.col("blocks") > 1).alias("is_split"))
    # The hub goes to every block of its cell.
    hub_rows = sizes.select("hub", F.col("hub").alias("id"), "blocks", F.expr("explode(sequence(0, blocks - 1)) block"))
    placed = placed.where("id <> hub").select("hub", "id", "blocks", "block").unionAll(hub_rows)
    # Several rows may have one id only if the input repeats ids; their sets all take part.
    # How many ids there are grows with the table, so they are never broadcast.
    members = rows.join(compared.hint("merge"), "id").select("id", "text", "is_split")
    sets = written(members.mapInArrow(_sets, "id long, shingles binary, is_split boolean"), "near_duplicates")
    inside = written(
        placed.join(sets.drop("is_split").hint("merge"), "id").groupBy("hub", "block").applyInArrow(
            _cell_links(percent), "hub long, a long, b long, near_hub boolean"),
        "near_duplicates")

    # Cells of several blocks: rows that differ from the hub also visit the other blocks.
    split = placed.where("blocks > 1 and id <> hub").join(
        inside.where("near_hub is not null").select("hub", F.col("a").alias("id"), "near_hub").distinct(),
        ["hub", "id"])
    across = meetings(split, cell_rows).join(sets.where("is_split").drop("is_split"), "id").groupBy(
        "hub", "block", "party").applyInArrow(_visitor_links(percent), "a long, b long")

    groups = connected_components(inside.select("a", "b").unionAll(across))
    named = classes.join(groups, "id", "left").select("set_id", F.coalesce("component", "id").alias("component"))
    out = signed.select("id", "n_shingles", "set_id").join(named, "set_id", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return near_duplicates(documents(spark, root))
