"""License notices against an exact search, and nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pytest
from pyspark.sql import functions as F

from freshet.llm import neighbours
from freshet.llm.licenses import NOTICES, find_notices
from freshet.llm.neighbours import nearest


def test_every_notice_is_found_amid_other_words(docs_of, clashing):
    filler = " ".join(f"word{i}" for i in range(50))
    texts = [f"{filler[:40 * (i % 3)]} {notice.upper()} {filler}" for i, (_, notice) in enumerate(NOTICES)]
    texts += [None, "", "MIT", "all rights", filler, "all rights, reserved\nunder"]
    found = find_notices(clashing(docs_of(texts)), NOTICES).collect()
    names = {(r.doc_id, r.license) for r in found}
    assert {(i, name) for i, (name, _) in enumerate(NOTICES)} <= names
    assert {i for i, _ in names} == {*range(len(NOTICES)), len(texts) - 1}
    assert all(0.8 <= r.containment <= 1 for r in found)
    assert find_notices(docs_of([]), NOTICES).count() == 0


def test_related_licenses_are_told_apart(docs_of):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as "
           "published by the Free Software Foundation; either version {} of the License, or (at your option) any later")
    commons = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met: * Redistributions of source code must retain the above copyright notice, "
           "this list of conditions and the following disclaimer. * Redistributions in binary form must reproduce the "
           "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
           "other materials provided with the distribution. {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS")
    names = ("* Neither the name of the company nor the names of its contributors may be used to endorse or promote "
             "products derived from this software without specific prior written permission.")
    expected = [
        ("GPL-2.0-or-later", gnu.format("General Public License", "2")),
        ("GPL-3.0-or-later", gnu.format("General Public License", "3")),
        ("LGPL-2.1-or-later", gnu.format("Lesser General Public License", "2.1")),
        ("AGPL-3.0-or-later", gnu.format("Affero General Public License", "3")),
        ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
        ("CC-BY-4.0", commons.format("")),
        ("CC-BY-NC-4.0", commons.format("-NonCommercial")),
        ("CC-BY-NC-ND-4.0", commons.format("-NonCommercial-NoDerivatives")),
        ("BSD-2-Clause", bsd.format("")),
        ("BSD-3-Clause", bsd.format(names)),
        ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
                "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
        ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                    "License 2.0 which is available at"),
        ("Unlicense", "This is free and unencumbered software released into the public domain."),
        ("CC0-1.0", "CC0 1.0 Universal"),
    ]
    found = find_notices(docs_of([f"some words {text} and others" for _, text in expected]), NOTICES).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (name, _) in enumerate(expected)]


def test_rows_of_one_id_keep_their_notices(docs_of):
    found = find_notices(docs_of([(1, "Released under the MIT License."), (1, "Licensed under CC BY 4.0.")]), NOTICES)
    assert {r.license for r in found.collect()} == {"MIT", "CC-BY-4.0"}


def test_templates_need_three_words(docs_of):
    with pytest.raises(ValueError):
        find_notices(docs_of([]), [("x", "two words")])


def exact(vectors: dict[int, np.ndarray], queries: list[int], k: int) -> dict[int, list[int]]:
    return {q: sorted((i for i in vectors if i != q), key=lambda i: (-float(vectors[i] @ vectors[q]), i))[:k]
            for q in queries}


def test_search_on_the_graph_finds_nearly_all(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 100)
    monkeypatch.setattr(neighbours, "PART_NODES", 50)
    rng = np.random.default_rng(4)
    vectors = {i: v for i, v in enumerate(rng.normal(size=(1500, 16)))}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    found = nearest(table, F.col("vec_id") % 20 == 0, k=10).collect()
    expected = exact(vectors, list(range(0, 1500, 20)), 10)
    right = sum(r.vec_id in expected[r.query_id] for r in found)
    assert len(found) == 750 and right >= 0.9 * 750
    assert all(r.score == pytest.approx(vectors[r.query_id] @ vectors[r.vec_id]) for r in found)


def test_each_node_makes_a_bounded_number_of_proposals():
    """Also where all nodes share their neighbours, so that rows grow with the nodes and not with their square."""
    rng = np.random.default_rng(6)
    for nodes in (50, 200):
        ids, others = np.repeat(np.arange(nodes), 20) + 1000, np.tile(np.arange(20), nodes)
        vectors = rng.normal(size=(20, 8))
        table = pa.table({"id": ids, "other": others, "score": np.zeros(len(ids)), "fresh": np.full(len(ids), True),
                          "vector": vectors[others].tolist(), "worst": np.full(len(ids), -np.inf)})
        proposals = neighbours.introduce(table)
        assert proposals.num_rows == nodes * 20 * (neighbours.PROPOSALS + 1)
        first = proposals.filter(pa.compute.equal(proposals["id"], 3)).to_pylist()
        nearest_of = sorted(set(range(20)) - {3}, key=lambda i: -vectors[i] @ vectors[3])[:neighbours.PROPOSALS]
        assert {r["other"] for r in first if r["other"] < 1000} == set(nearest_of)


def test_near_copies_are_told_apart_beside_an_outlier(spark):
    rng = np.random.default_rng(5)
    centre = rng.normal(size=16)
    vectors = {i: centre + 1e-5 * rng.normal(size=16) for i in range(1000)}
    vectors[1000] = -1e8 * centre
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    found = nearest(table, F.col("vec_id") % 50 == 1, k=20).collect()
    expected = exact(vectors, list(range(1, 1000, 50)), 20)
    assert len(found) == 400 and sum(r.vec_id in expected[r.query_id] for r in found) >= 0.95 * 400


def test_copies_ties_and_unusable_vectors(spark):
    rows = [(i, [1.0, 0.0]) for i in range(30)] + [(30, [0.5, 1.0]), (30, [0.5, 1.0])]
    rows += [(31, None), (32, [0.0, 0.0]), (33, [None, 1.0]), (34, [float("nan"), 1.0]), (35, [float("inf"), 1.0]),
             (36, [1.0]), (None, [1.0, 1.0]), (40, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("id", F.lit("clash"))
    found = sorted(nearest(table, F.col("vec_id") % 5 == 0, k=4).collect())
    assert {r.query_id for r in found} == {0, 5, 10, 15, 20, 25, 30}
    assert [r.vec_id for r in found if r.query_id == 0] == [1, 2, 3, 4]
    assert [r.vec_id for r in found if r.query_id == 5] == [0, 1, 2, 3]
    assert [(r.rank, r.vec_id) for r in found if r.query_id == 30] == [(1, 0), (2, 1), (3, 2), (4, 3)]


def test_few_vectors_and_none(spark):
    schema = "vec_id long, embedding array<float>"
    few = nearest(spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [-1.0])], schema), F.col("vec_id") == 0)
    assert [(r.rank, r.vec_id) for r in few.orderBy("rank").collect()] == [(1, 1), (2, 2)]
    assert nearest(spark.createDataFrame([], schema), F.lit(True)).count() == 0
