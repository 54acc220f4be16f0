"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every id that occurs in ``links`` (columns ``a`` and ``b``).

    Each round replaces the links of an id by links from its neighbours to the smallest of them, first for larger
    neighbours, then for smaller ones. Components are kept, paths shorten by a factor each time, and every group
    is reduced by a plain ``min``, so an id with very many links is no problem. It ends when all links of a
    component lead to its smallest id. Returns ``id`` and ``component``; self-links are allowed, nulls are not.
    """
    given = written(links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to")).distinct(), "components")
    nodes = given.select(F.explode(F.array("id", "to")).alias("id")).distinct()
    links = given.where("id <> to")
    before = None
    while True:
        both = links.unionAll(links.select(F.col("to").alias("id"), F.col("id").alias("to")))
        links = _towards_smallest(both, F.col("to") > F.col("id"))
        links = written(_towards_smallest(links, F.lit(True)), "components")
        now = links.agg(F.count("*"), F.sum(F.col("id").cast("decimal(38,0)")),
                        F.sum(F.col("to").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return nodes.join(links.select("id", F.col("to").alias("component")), "id", "left").select(
        "id", F.coalesce("component", "id").alias("component"))


def _towards_smallest(links: DataFrame, moved) -> DataFrame:
    """Point the neighbours of each id that satisfy ``moved``, and the id itself, to its smallest neighbour."""
    smallest = links.groupBy("id").agg(F.least(F.min("to"), F.col("id")).alias("root"))
    near = links.where(moved).join(smallest, "id").select(F.col("to").alias("id"), F.col("root").alias("to"))
    return near.unionAll(smallest.select("id", F.col("root").alias("to"))).where("id <> to").distinct()
