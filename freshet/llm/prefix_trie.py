"""Conversations that begin alike, as a trie: which prefixes they share, and how many words a prefix cache would save.

A conversation is a string whose letters are its turns. The trie is a z-fast trie. It stores compacted nodes only, those
where conversations part or end, each with the edge of turns that leads to it. A node is found by the hash of its handle,
the prefix whose length is the two-fattest number on that edge: the one that the highest power of two divides. A
conversation therefore finds the edge on which it leaves the trie by a binary search over its prefixes, with one join for
each power of two.

Conversations are inserted in batches. All search at once; of those that leave the trie by the same new turn, one is
inserted, and the others go on from there in the next batch. The one is picked by hash, which halves what is left on
average, so the number of batches grows with the logarithm of the largest group.

Prefixes are named by the first 16 bytes of a SHA-256 over their turns, so texts are read once, to be hashed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.llm.tables import written

ROOT = b""
NAME_BYTES = 16
# Ids are joined to texts in ranges this long before a task hashes them in order.
ID_RANGE = 4096

EDGE = "array<struct<prefix: binary, words: long>>"
SUMS = ["n_convs", "n_leaves", "ended_words", "own_words"]


def prefix_names(turns: pa.Array) -> pa.Array:
    """The name of every prefix of each list of turn digests."""
    found = []
    for row in turns:
        state, names = hashlib.sha256(), []
        for turn in row.as_py():
            state.update(turn)
            names.append(state.digest()[:NAME_BYTES])
        found.append(names)
    return pa.array(found, pa.list_(pa.binary()))


def name_conversations(turns: DataFrame, turnless: DataFrame | None = None) -> DataFrame:
    """One stored row per conversation: ``conv_id``, ``node``, the name of the whole, and ``string``, that of every prefix.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``turnless`` may name conversations (``conv_id``) without any.
    Turns are ordered by ``turn``, null first, ties by content. A null role or text counts as empty, repeated rows are
    turns of their own, and rows without ``conv_id`` are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    letters = turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long"), F.struct(
        F.col("turn"), F.unhex(F.sha2(F.concat(F.sha2(role, 256), text), 256)).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")).alias("letter"))
    ordered = letters.groupBy("conv_id").agg(F.array_sort(F.collect_list("letter")).alias("letters"))
    names = F.arrow_udf(prefix_names, "array<binary>")(F.col("letters.digest"))
    named = ordered.select("conv_id", F.arrays_zip(names.alias("prefix"), F.col("letters.words").alias("words")).cast(EDGE)
                           .alias("string"))
    if turnless is not None:
        ids = turnless.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
        named = named.join(ids, "conv_id", "full_outer").withColumn("string", F.coalesce("string", F.array().cast(EDGE)))
    return written(named.select("conv_id", F.coalesce(prefix("string", F.size("string")), F.lit(ROOT)).alias("node"), "string"),
                   "prefix_trie")


def prefix(edge: str, place: Column) -> Column:
    """The prefix at a place of an edge, counted from 1; null before and beyond it."""
    return F.try_element_at(F.col(edge), F.when(place > 0, place).cast("int"))["prefix"]


def words_of(edge: Column) -> Column:
    return F.aggregate(edge, F.lit(0).cast("long"), lambda total, x: total + x["words"])


def two_fattest(top: Column, depth: Column) -> Column:
    """The number in ``(top, depth]`` that the highest power of two divides: ``depth`` less the bits below the first that differs."""
    bits = F.length(F.bin(top.bitwiseXOR(depth))) - 1
    return F.call_function("shiftleft", F.call_function("shiftright", depth, bits), bits)


def or_nothing(key: Column, own: str) -> Column:
    """A join key; where it is null, one that no other row has, so that these rows don't all meet in one task."""
    return F.coalesce(key, F.concat(F.col(own), F.lit(b"-")))


def leave(waiting: DataFrame, nodes: DataFrame) -> DataFrame:
    """Where each waiting conversation leaves the trie.

    ``known`` is the depth of a node that lies on the conversation's path; it becomes the depth reached. ``exit`` is the node
    below, null if no edge begins with the conversation's next turn.
    """
    at = two_fattest(F.col("top"), F.col("depth")) - F.col("top")
    handles = nodes.select(prefix("edge", at).alias("handle"), F.col("node").alias("found"), F.col("top").alias("above"),
                           F.col("depth").alias("below"))
    state = waiting.withColumn("end", F.col("length"))
    for power in reversed(range(int(waiting.agg(F.max("length")).first()[0]).bit_length())):
        place = F.col("end") - F.col("end") % (1 << power)
        asked = place > F.col("known")
        fits = F.coalesce(prefix("string", F.col("below")) == F.col("found"), F.lit(False))
        # Without such a handle the search goes on below it. A handle leads to its node if the edge fits to its end;
        # otherwise the conversation leaves on that edge, and the search is over.
        state = (state.withColumn("handle", or_nothing(F.when(asked, prefix("string", place)), "node"))
                 .join(handles, "handle", "left").select(
            *waiting.columns[:-1],
            F.when(fits, F.col("below")).otherwise(F.coalesce("above", "known")).alias("known"),
            F.when(fits, F.col("end")).when(F.col("found").isNotNull(), F.col("above"))
            .when(asked, place - 1).otherwise(F.col("end")).alias("end")))
    edges = nodes.select(F.col("edge")[0]["prefix"].alias("next"), F.col("node").alias("exit"), F.col("edge").alias("passed"))
    alike = F.size(F.filter("passed", lambda x, i: x["prefix"] == prefix("string", F.col("known") + i + 1)))
    return (state.withColumn("next", or_nothing(prefix("string", F.col("known") + 1), "node")).join(edges, "next", "left")
            .withColumn("known", F.col("known") + F.when(F.col("exit").isNull(), 0).otherwise(alike))
            .select(*waiting.columns, "exit"))


def split(nodes: DataFrame, cuts: DataFrame) -> DataFrame:
    """Cut edges at the depths ``known`` at which conversations leave them; ``exit`` is the node below."""
    places = cuts.groupBy(F.col("exit").alias("node")).agg(F.sort_array(F.collect_set("known")).alias("cuts"))
    ends = F.concat(F.filter(F.coalesce("cuts", F.array().cast("array<long>")), lambda x: x < F.col("depth")), F.array("depth"))
    starts = F.concat(F.array("top"), F.slice("ends", 1, F.size("ends") - 1))
    pieces = nodes.join(places, "node", "left").withColumn("ends", ends).withColumn(
        "piece", F.explode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))))
    start, end = F.col("piece.start") - F.col("top"), F.col("piece.end") - F.col("top")
    return pieces.select(
        prefix("edge", end).alias("node"), F.coalesce(prefix("edge", start), "parent").alias("parent"),
        F.col("piece.start").alias("top"), F.col("piece.end").alias("depth"),
        (F.col("words_above") + words_of(F.slice("edge", F.lit(1), start.cast("int")))).alias("words_above"),
        F.slice("edge", (start + 1).cast("int"), (end - start).cast("int")).alias("edge"))


def compacted_nodes(distinct: DataFrame) -> DataFrame:
    """The nodes below the root for distinct conversations, as a stored table.

    ``edge`` holds the prefixes from below ``parent``, at depth ``top``, to the node itself, at ``depth``.
    """
    waiting = distinct.where("length > 0").select("node", "string", "length", F.lit(0).cast("long").alias("known"))
    nodes = distinct.sparkSession.createDataFrame(
        [], f"node binary, parent binary, top long, depth long, words_above long, edge {EDGE}")
    while not waiting.isEmpty():
        left = written(leave(waiting, nodes), "prefix_trie")
        onward = left.where("known < length").withColumn("next", prefix("string", F.col("known") + 1))
        first = onward.groupBy("next").agg(F.min_by(F.struct("node", "string", "length", "known"), "node").alias("one"))
        known = F.col("known").cast("int")
        leaves = first.select("one.*").select(
            "node", F.coalesce(prefix("string", known), F.lit(ROOT)).alias("parent"), F.col("known").alias("top"),
            F.col("length").alias("depth"), words_of(F.slice("string", F.lit(1), known)).alias("words_above"),
            F.slice("string", known + 1, F.size("string")).alias("edge"))
        nodes = written(split(nodes, left.where("exit is not null")).unionByName(leaves), "prefix_trie")
        waiting = written(onward.join(nodes.select("node"), "node", "left_anti").select(waiting.columns), "prefix_trie")
    return nodes


def with_subtrees(nodes: DataFrame) -> DataFrame:
    """Add up ``SUMS`` and find the smallest ``conv_id`` over each node and all nodes below it.

    Each round adds what lies twice as far below, so their number grows with the logarithm of the height. ``far`` is the
    node that many steps above; the root, where all would meet, is left out.
    """
    state = nodes.withColumn("far", F.when(F.col("parent") != F.lit(ROOT), F.col("parent")))
    while True:
        state = written(state, "prefix_trie")
        rising = state.where("far is not null")
        if rising.isEmpty():
            return state.drop("far")
        below = rising.groupBy(F.col("far").alias("node")).agg(
            *[F.sum(c).alias(f"more_{c}") for c in SUMS], F.min("conv_id").alias("other_conv_id"))
        onward = state.select(F.col("node").alias("key"), F.col("far").alias("farther"))
        state = state.join(below, "node", "left").withColumn("key", or_nothing(F.col("far"), "node")).join(
            onward, "key", "left").select(
            *nodes.drop(*SUMS, "conv_id").columns, F.least("conv_id", "other_conv_id").alias("conv_id"),
            *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in SUMS], F.col("farther").alias("far"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every distinct prefix of the conversations from ``name_conversations``, the empty one included.

    Returns one row per prefix: ``node``, its name; ``conv_id``, the smallest conversation that starts with it, and ``depth``,
    so that the prefix is the first ``depth`` turns of that conversation; ``parent_conv_id``, that of the prefix one turn shorter
    (null for the empty one); ``n_convs`` that start with it; ``n_children``, prefixes one turn longer; ``n_leaves``, the prefixes
    from here on that none continues; ``saved_tokens``, the words of all prefixes from here on times the conversations
    beyond the first that start with each. No conversations give no rows.
    """
    distinct = written(conversations.groupBy("node").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("string").alias("string")).withColumn(
        "length", F.size("string").cast("long")), "prefix_trie")
    total = distinct.agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")).first()

    nodes = compacted_nodes(distinct)
    ends = distinct.select("node", "n_convs", "conv_id", (F.col("n_convs") * words_of(F.col("string"))).alias("ended_words"))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = with_subtrees(nodes.join(ends, "node", "left").join(children, "node", "left").fillna(
        0, ["n_convs", "n_children", "ended_words"]).withColumns({
            "n_leaves": (F.col("n_children") == 0).cast("long"), "own_words": words_of(F.col("edge"))}))

    above = nodes.select(F.col("node").alias("key"), F.col("conv_id").alias("above"))
    key = or_nothing(F.when(F.col("parent") != F.lit(ROOT), F.col("parent")), "node")
    before = words_of(F.slice("edge", F.lit(1), F.col("place")))
    last = F.col("place") == F.size("edge") - 1
    below = nodes.withColumn("key", key).join(above, "key", "left").select(
        "*", F.posexplode("edge").alias("place", "step")).select(
        F.col("step.prefix").alias("node"), "conv_id", (F.col("top") + F.col("place") + 1).alias("depth"),
        F.when(F.col("place") > 0, F.col("conv_id")).otherwise(F.coalesce("above", F.lit(total.conv_id))).alias("parent_conv_id"),
        "n_convs", F.when(last, F.col("n_children")).otherwise(1).alias("n_children"), "n_leaves",
        (F.col("ended_words") - F.col("n_convs") * (F.col("words_above") + before)
         - (F.col("own_words") - before)).alias("saved_tokens"))
    top = nodes.where(F.col("parent") == F.lit(ROOT)).agg(
        F.count("*").alias("n_children"), F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"),
        F.coalesce(F.sum(F.col("ended_words") - F.col("own_words")), F.lit(0)).alias("saved_tokens"))
    root = top.where(F.lit(total.n_convs is not None)).select(
        F.lit(ROOT).alias("node"), F.lit(total.conv_id).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"), F.lit(total.n_convs).cast("long").alias("n_convs"), "n_children",
        "n_leaves", "saved_tokens")
    return below.unionByName(root)


def ending_digests(conversations: DataFrame) -> DataFrame:
    """For each ``node`` where conversations end, the SHA-256 of their ids: decimal, ascending, joined by commas.

    A task reads the ids of a node in order, as texts that each hold a range of them, and keeps none.
    """
    ranges = conversations.groupBy("node", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            found = []
            for node, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                if node == current:
                    state.update(b",")
                else:
                    if state:
                        found.append((current, state.hexdigest()))
                    current, state = node, hashlib.sha256()
                state.update(ids.as_py().encode())
            yield digest_rows(found)
        yield digest_rows([(current, state.hexdigest())] if state else [])

    ordered = ranges.repartition("node").sortWithinPartitions("node", "range").select("node", "ids")
    return ordered.mapInArrow(digests, "node binary, ends_sha256 string")


def digest_rows(found: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x for x, _ in found], pa.binary()), pa.array([x for _, x in found], pa.string())],
                                      ["node", "ends_sha256"])


def with_ending_digests(trie: DataFrame, conversations: DataFrame) -> DataFrame:
    """Add ``ends_sha256`` to a trie of the conversations; where none ends, it is the digest of an empty text."""
    return trie.join(ending_digests(conversations), "node", "left").fillna({"ends_sha256": hashlib.sha256().hexdigest()})
