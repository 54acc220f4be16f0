"""Approximate nearest neighbours: a neighbour graph built by NN-descent, and greedy search on it.

Each vector starts with its nearest neighbours among small blocks of vectors that lie on the same sides of random
planes. Then rounds of joins follow: a neighbour's neighbour is likely a neighbour, so the neighbours of each vector are
introduced to each other, and each vector keeps the best it was shown. A search starts from the query's own neighbours
and moves on to the neighbours of the best vectors seen, until it finds no better ones. Both compare the original vectors
in double precision, so that near copies are told apart and vectors may differ in size at will.

The graph is a table of edges with at most ``NEIGHBOURS`` rows a vector, so that a round's rows grow with the number of
vectors, and a vector that is near to very many others costs no task more than the rest. Equal vectors are one node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freshet.llm.tables import written
from freshet.sources.tables import table_path

NEIGHBOURS = 50
# How many of a node's other neighbours each neighbour gets to know in a round, at most.
PROPOSALS = 8
ROUNDS = 6
# Rounds end early when fewer neighbours than this are new, per vector.
SETTLED = 0.5
# The start compares blocks of this many vectors, in as many orders as there are turns.
BLOCK = 1000
TURNS = 3
PLANES = 16
# Nodes whose neighbours' vectors are in a task's memory at a time: about 6 MB at 64 components.
PART_NODES = 250
# How many of the best vectors seen a search keeps, and moves on from.
BEAM = 100
# How often a search moves on from what is new among the best vectors seen, at most.
STEPS = 6

EDGES = "id long, other long, score double"


def vectors_of(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """The vectors of a table as rows of a matrix."""
    column = table["vector"]
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def as_edges(ids: np.ndarray, others: np.ndarray, scores: np.ndarray) -> dict[str, np.ndarray]:
    return {"id": ids, "other": others, "score": scores}


def within_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector's nearest neighbours among the ``BLOCK`` rows around it."""
    for batch in batches:
        all_ids, all_vectors = batch["id"].to_numpy(), vectors_of(batch)
        # Blocks of even size, so that none is left with a few rows.
        for rows in np.array_split(np.arange(len(all_ids)), -(-len(all_ids) // BLOCK) or 1):
            ids, vectors = all_ids[rows], all_vectors[rows]
            keep = min(NEIGHBOURS, len(ids) - 1)
            if keep < 1:
                continue
            scores = vectors @ vectors.T
            np.fill_diagonal(scores, -np.inf)
            columns = np.argpartition(-scores, keep - 1, axis=1)[:, :keep]
            yield pa.RecordBatch.from_pydict(as_edges(
                np.repeat(ids, keep), ids[columns].ravel(), np.take_along_axis(scores, columns, 1).ravel()))


def introduce(rows: pa.Table) -> pa.Table:
    """Propose the neighbours of each node to each other, where they are better than what the other has.

    ``rows`` are a part's edges with the neighbours' vectors and the lowest score that still counts for each. Two
    neighbours that were both there in the last round have met.
    """
    rows = rows.sort_by("id")
    ids, others, worst = (rows[name].to_numpy() for name in ("id", "other", "worst"))
    fresh, vectors = rows["fresh"].to_numpy(), vectors_of(rows)
    first = np.searchsorted(ids, ids)
    place = np.arange(len(ids)) - first
    groups = np.full((len(ids), place.max() + 1), -1)
    groups[first, place] = np.arange(len(ids))
    groups = groups[np.unique(first)]

    near = vectors[groups]
    scores = near @ near.transpose(0, 2, 1)
    there = groups >= 0
    useful = there[:, :, None] & there[:, None, :] & (fresh[groups][:, :, None] | fresh[groups][:, None, :])
    useful &= (scores > worst[groups][:, :, None]) & ~np.eye(groups.shape[1], dtype=bool)
    scores[~useful] = -np.inf
    keep = min(PROPOSALS, groups.shape[1])
    columns = np.argpartition(-scores, keep - 1, axis=2)[:, :, :keep]
    scores = np.take_along_axis(scores, columns, 2)
    of = np.broadcast_to(groups[:, :, None], columns.shape)
    to = np.take_along_axis(np.broadcast_to(groups[:, None, :], useful.shape), columns, 2)
    good = scores > -np.inf
    # A new neighbour may not know the node yet.
    back = fresh & (rows["score"].to_numpy() > worst)
    return pa.table(as_edges(np.append(others[of[good]], others[back]), np.append(others[to[good]], ids[back]),
                             np.append(scores[good], rows["score"].to_numpy()[back])))


def best(edges: DataFrame, keep: int) -> DataFrame:
    """Each node's ``keep`` edges of highest score, each once, ties by id; ``fresh`` only if all copies of it are."""
    once = edges.groupBy("id", "other").agg(F.max("score").alias("score"), F.min("fresh").alias("fresh"))
    order = Window.partitionBy("id").orderBy(F.desc("score"), "other")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def side_of_planes(vectors: DataFrame, turn: int) -> Column:
    """The sides of ``PLANES`` planes that a vector lies on, as text; each plane stands between two random vectors."""
    drawn = vectors.orderBy(F.xxhash64("id", F.lit(turn)), "id").limit(2 * PLANES).collect()
    points = np.array([row["vector"] for row in drawn], float)
    points = points / np.abs(points).max(axis=1, keepdims=True)
    pairs = len(points) // 2
    normals = points[:pairs] - points[pairs:2 * pairs]
    middles = (normals * (points[:pairs] + points[pairs:2 * pairs])).sum(axis=1) / 2

    @F.pandas_udf("string")
    def sides(column: pd.Series) -> pd.Series:
        rows = np.stack(column.to_numpy()).astype(float)
        above = (rows / np.abs(rows).max(axis=1, keepdims=True)) @ normals.T > middles
        return pd.Series(["".join("01"[x] for x in row) for row in above.tolist()], dtype=object)

    return sides("vector")


def build_graph(vectors: DataFrame, count: int) -> DataFrame:
    """The neighbour graph of distinct vectors (``id`` and ``vector``), as a stored table of edges."""
    starts = None
    for turn in range(TURNS):
        ordered = (vectors.withColumn("sides", side_of_planes(vectors, turn))
                   .repartitionByRange(-(-count // (10 * BLOCK)) or 1, "sides", "id").sortWithinPartitions("sides", "id"))
        start = ordered.select("id", "vector").mapInArrow(within_blocks, EDGES)
        starts = start if starts is None else starts.union(start)
    graph = written(best(starts.withColumn("fresh", F.lit(True)), NEIGHBOURS), "neighbours")

    part = F.pmod(F.xxhash64("id"), F.lit(-(-count // PART_NODES) or 1))
    for _ in range(ROUNDS):
        worst = graph.where(F.col("rank") == NEIGHBOURS).select("id", F.col("score").alias("worst"))
        others = vectors.join(worst, "id", "left").select(
            F.col("id").alias("other"), "vector", F.coalesce("worst", F.lit(float("-inf"))).alias("worst"))
        proposals = graph.drop("rank").join(others, "other").groupBy(part).applyInArrow(introduce, EDGES)
        known = graph.select("id", "other", "score", F.lit(False).alias("fresh"))
        graph = written(best(known.union(proposals.withColumn("fresh", F.lit(True))), NEIGHBOURS), "neighbours")
        if graph.where("fresh").count() < SETTLED * count:
            break
    return graph


def inner_product(left: str, right: str) -> Column:
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def search(graph: DataFrame, vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """Greedy search from the nodes ``queries`` (column ``id``): edges to the best ``BEAM`` nodes found for each."""
    asked = vectors.join(queries, "id", "left_semi").withColumnRenamed("vector", "query")
    links = graph.select(F.col("id").alias("via"), F.col("other").alias("next"))
    found = graph.join(queries, "id", "left_semi").withColumn("fresh", F.lit(True))
    for _ in range(STEPS):
        onward = (found.where("fresh").select("id", F.col("other").alias("via")).join(links, "via")
                  .where("next <> id").select("id", F.col("next").alias("other")).distinct()
                  .join(found, ["id", "other"], "left_anti"))
        seen = (onward.join(vectors.withColumnRenamed("id", "other"), "other").join(asked, "id")
                .select("id", "other", inner_product("query", "vector").alias("score"), F.lit(True).alias("fresh")))
        known = found.select("id", "other", "score", F.lit(False).alias("fresh"))
        found = written(best(known.union(seen), BEAM), "neighbours")
        if found.where("fresh").isEmpty():
            break
    return found


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows of largest inner product for each row that satisfies ``is_query``, the row itself left out.

    Returns ``query_id``, ``rank`` (from 1), ``id_column`` and ``score``, ties going to the smaller id; all other
    rows, if there are fewer than ``k``. Vectors that are null, zero, of another length than most, or that hold null,
    infinite or undefined components take no part, nor do rows without an id. Ids are expected to be unique; of
    repeated rows one counts. The search is approximate; up to ``BLOCK`` distinct vectors it finds all. ``k`` is less
    than half of ``BEAM``.
    """
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    # Single precision stays as it is: half the bytes to move, and nothing lost.
    kind = "array<float>" if vectors.schema[vector_column].dataType == T.ArrayType(T.FloatType()) else "array<double>"
    rows = (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast(kind).alias("v"),
                           is_query.alias("asked"))
            .where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0)))
    usual = rows.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    if usual is None:
        return rows.selectExpr("id query_id", "1 rank", f"id `{id_column}`", "0d score").limit(0)
    rows = rows.where(F.size("v") == usual["size"])

    # Of equal vectors the smallest id is the node. A query needs k + 1 of them at most.
    named = rows.groupBy("v").agg(F.min("id").alias("node"))
    nodes = written(named, "neighbours")
    order = Window.partitionBy("v").orderBy("id")
    members = (rows.select("v", "id").withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
               .join(nodes, "v").select("node", "id", "v"))
    members = written(members.dropDuplicates(["node", "id"]), "neighbours")

    points = nodes.select(F.col("node").alias("id"), F.col("v").alias("vector"))
    graph = build_graph(points, nodes.count())
    asked = written(rows.where("asked").join(nodes, "v").select(F.col("id").alias("query_id"), "node", "v")
                    .dropDuplicates(["query_id"]), "neighbours")
    queries = asked.select(F.col("node").alias("id")).distinct()
    found = search(graph, points, queries)

    # Nodes stand for all rows of equal vectors, the query's own too; the margin covers ties.
    near = (found.where(F.col("rank") <= 2 * k + 10).select(F.col("id").alias("node"), "other")
            .union(queries.select("id", "id")))
    scored = (asked.join(near, "node")
              .join(members.select(F.col("node").alias("other"), "id", F.col("v").alias("w")), "other")
              .where("id <> query_id").select("query_id", "id", inner_product("v", "w").alias("score")))
    ranked = scored.withColumn("rank", F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding, among all others."""
    return nearest(spark.read.parquet(table_path(root, "embeddings")), F.col("vec_id") % 20 == 0)
