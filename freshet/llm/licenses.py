"""License notices in texts: MinHash bands over overlapping windows retrieve templates, exact containment confirms.

Everything runs on built-in functions. A text becomes a list of hashed 3-word shingles. Windows of six shingles start
at every third one, so each stretch of the text lies in two of them. A window and a stretch of a template meet if they
agree on the smallest value of one of 40 hash functions. Even the shortest template, a single shingle in a window of
six, is missed with a probability of (5/6)^40, below 0.001; longer ones are practically never missed. Only windows
that hold some template's shingle can agree, so only those are hashed further.

Licenses of one family share most of their words. So a template marks the words that tell its license from others,
and where several templates fit the same words, the one that accounts for most of them is reported.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.tables import documents

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 6
STEP = 3
BANDS = 40
# A notice is reported if this share of its template's shingles is there.
CONTAINED = 0.8

# A notice may have this many more words for every ten shingles of its template.
INSERTED = 5


def _gnu_notices() -> list[tuple[str, str]]:
    terms = "you can redistribute it and/or modify it under the terms of the"
    found = []
    for code, kind, version in (("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"),
                                ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"),
                                ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")):
        name = f"GNU {kind} Public License"
        found += [
            (f"{code}-only", f"This work is licensed under the {{{name}, version {version}}}."),
            (f"{code}-only", f"{terms} {{{name} version {version}}} as published by the Free Software Foundation"),
            (f"{code}-only", f"{terms} {{{name}}} as published by the Free Software {{Foundation, version {version} of}} "
                             "the License"),
            (f"{code}-or-later", f"This work is licensed under the {{{name}, version {version} or later}}."),
            (f"{code}-or-later", f"This work is licensed under the {{{name}, version {version} or any later}} version."),
            (f"{code}-or-later", f"{terms} {{{name}}} as published by the Free Software Foundation, "
                                 f"{{either version {version} of}} the License, or"),
        ]
    return found


def _creative_commons_notices() -> list[tuple[str, str]]:
    found = []
    for version, scope in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
        unchanged = "NoDerivatives" if version == "4.0" else "NoDerivs"
        for code, terms in (("BY", ""), ("BY-SA", "-ShareAlike"), ("BY-NC", "-NonCommercial"), ("BY-ND", f"-{unchanged}"),
                            ("BY-NC-SA", "-NonCommercial-ShareAlike"), ("BY-NC-ND", f"-NonCommercial-{unchanged}")):
            found += [(f"CC-{code}-{version}", f"Licensed under {{CC {code} {version}}}."),
                      (f"CC-{code}-{version}", "This work is licensed under a Creative "
                                               f"{{Commons Attribution{terms} {version}}} {scope} License.")]
    return found


_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met")
_BSD_CONDITIONS = (
    f"{_BSD}: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided")
_BSD_NAMES = ("{Neither the name of} the copyright holder nor the names of its contributors may be used to {endorse or "
              "promote products} derived from this software without specific prior written permission")
_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction")
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose {with or without fee is hereby granted"

# Notices by which texts state their license, under SPDX identifiers. Words in braces must be there in full. The opening
# of the BSD licenses alone doesn't say which of them it is.
NOTICES = [
    ("Apache-2.0", "Licensed under the {Apache License, Version 2.0}."),
    ("Apache-2.0", "Licensed under the {Apache License, Version 2.0} (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released {under the MIT License}."),
    ("MIT", "Licensed {under the MIT License}."),
    ("MIT", _MIT),
    ("MIT-0", f"{_MIT}, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
              "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is {furnished "
              "to do so. THE SOFTWARE} IS PROVIDED"),
    ("BSD", _BSD),
    ("BSD-2-Clause", f"{_BSD_CONDITIONS} {{with the distribution. THIS SOFTWARE}} IS PROVIDED BY"),
    ("BSD-3-Clause", f"{_BSD_CONDITIONS} with the distribution. 3. {_BSD_NAMES}"),
    ("BSD-4-Clause", f"{_BSD_CONDITIONS} with the distribution. 3. {{All advertising materials mentioning features}} or use "
                     f"of this software must display the following acknowledgement. 4. {_BSD_NAMES}"),
    ("ISC", f"{_ISC}, provided that}} the above copyright notice and this permission notice appear in all copies"),
    ("ISC", "Licensed {under the ISC License}."),
    ("0BSD", f"{_ISC}. THE SOFTWARE}} IS PROVIDED"),
    *_gnu_notices(),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}."),
    ("MPL-1.1", "The contents of this file are subject to the {Mozilla Public License Version 1.1}"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the {Eclipse Public "
                "License 2.0}"),
    ("EPL-2.0", "are made available under the terms of the {Eclipse Public License v. 2.0}"),
    ("EPL-1.0", "are made available under the terms of the {Eclipse Public License v1.0}"),
    ("BSL-1.0", "Distributed under the {Boost Software License, Version 1.0}."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
             "held liable for any damages arising from the use of this software"),
    ("Unlicense", "This is {free and unencumbered software} released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author has {waived all copyright and related or neighboring rights} "
                "to this work"),
    ("CC0-1.0", "{CC0 1.0 Universal}"),
    *_creative_commons_notices(),
    ("proprietary", "All rights reserved."),
]


def _with_shingles(df: DataFrame, text: Column) -> DataFrame:
    """Add ``shingles``: hashes of every three consecutive words, runs of a to z and digits in lower case.

    The words are a column of their own, so that they are cut once a text and not once a shingle.
    """
    words = F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")
    return df.withColumn("words", words).withColumn("shingles", F.when(
        F.size("words") >= SHINGLE_WORDS,
        F.transform(F.sequence(F.lit(0), F.size("words") - SHINGLE_WORDS),
                    lambda i: F.xxhash64(*(F.col("words")[i + k] for k in range(SHINGLE_WORDS)))))).drop("words")


def _minima(window: Column) -> Column:
    """The smallest value in a window of each of the hash functions."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)),
                       lambda band: F.array_min(F.transform(window, lambda h: F.xxhash64(h, band))))


def find_notices(docs: DataFrame, templates: list[tuple[str, str]], id_column: str = "doc_id",
                 text_column: str = "text", contained: float = CONTAINED) -> DataFrame:
    """Find the notices ``templates``, pairs of a name and a text of three words or more.

    A template's words in braces, three or more at a time, must all be there, whatever share of the rest is. Where
    several templates fit the same words of a text, only the one with most shingles there counts.

    Returns one row per input id and name found: ``id_column``; ``license``; ``containment``, the largest share of a
    template's distinct shingles that stand together in the text; ``first_shingle``, the number of the first word of
    the earliest window (from 0) near which it was found. Texts without a notice, null and short ones have no row.
    Rows that share an id are reported together; other columns are ignored. Templates are literals of the query, so
    their number is bounded by its author.
    """
    spark = docs.sparkSession
    telling = [(i, part) for i, (_, text) in enumerate(templates) for part in re.findall("{(.*?)}", text, re.DOTALL)]
    short = [text for text in [text for _, text in templates] + [part for _, part in telling]
             if len(re.findall("[a-z0-9]+", text.lower())) < SHINGLE_WORDS]
    if short or not templates:
        raise ValueError(f"templates of at least {SHINGLE_WORDS} words are needed: {short}")
    known = _with_shingles(spark.createDataFrame(
        [(i, name, text) for i, (name, text) in enumerate(templates)], "template int, license string, notice string"),
        F.col("notice")).withColumn("wanted", F.array_distinct("shingles")).collect()
    needed: dict[int, list[int]] = {}
    for row in _with_shingles(spark.createDataFrame(telling, "template int, part string"), F.col("part")).collect():
        needed.setdefault(row.template, []).extend(row.shingles)
    reach = max(len(row.shingles) + len(row.shingles) // 10 * INSERTED for row in known)
    every = sorted({h for row in known for h in row.wanted})
    notices = spark.createDataFrame(
        [(row.template, row.license, row.shingles, row.wanted, needed.get(row.template, []),
          len(row.shingles) // 10 * INSERTED) for row in known],
        "template int, license string, notice array<long>, wanted array<long>, needed array<long>, more int")
    stretches = spark.createDataFrame(
        [(row.template, row.shingles[i:i + WINDOW_SHINGLES]) for row in known
         for i in range(max(1, len(row.shingles) - WINDOW_SHINGLES + 1))], "template int, stretch array<long>")
    bands = stretches.select("template", F.posexplode(_minima(F.col("stretch"))).alias("band", "least")).distinct()

    hashed = _with_shingles(docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"),
                                        F.monotonically_increasing_id().alias("row")), F.col("text")).drop("text")
    # The last windows that hold shingle i, and the one before, start at multiples of STEP.
    marked = F.transform("shingles", lambda h, i: F.when(h.isin(every), F.floor(i / STEP).cast("int")))
    starts = F.array_distinct(F.flatten(F.transform(
        F.array_distinct(F.array_compact(marked)),
        lambda i: F.filter(F.array(*(i - k for k in range(WINDOW_SHINGLES // STEP))), lambda j: j >= 0))))
    windows = (hashed.select("row", "id", "shingles", F.explode(starts).alias("start"))
               .withColumn("start", F.col("start") * STEP)
               .withColumn("from", F.greatest(F.lit(0), F.col("start") - reach))
               .select("row", "id", "start", "from", F.slice("shingles", F.col("start") + 1, WINDOW_SHINGLES).alias("window"),
                       F.slice("shingles", F.col("from") + 1, 2 * reach + WINDOW_SHINGLES).alias("near")))
    met = windows.select("*", F.posexplode(_minima(F.col("window"))).alias("band", "least")).join(
        F.broadcast(bands), ["band", "least"])
    # The first shingle in common tells where in the text the notice begins, give or take the words inserted.
    common = F.array_intersect("window", "wanted")[0]
    begin = F.col("start") + F.array_position("window", common) - F.array_position("notice", common) - F.col("more")
    confirmed = (met.join(F.broadcast(notices), "template")
                 .withColumn("begin", begin.cast("int") - F.col("from"))
                 .withColumn("place", F.slice("near", F.greatest(F.lit(0), F.col("begin")) + 1, F.greatest(
                     F.lit(0), F.size("notice") + 2 * F.col("more") + F.least(F.lit(0), F.col("begin")))))
                 .withColumn("matched", F.size(F.array_intersect("wanted", "place")))
                 .withColumn("containment", F.col("matched") / F.size("wanted"))
                 .where((F.col("containment") >= contained) & (F.size(F.array_except("needed", "place")) == 0)))
    # Each shingle of the text counts for one template.
    best = (confirmed.select("row", "id", "start", "template", "license", "wanted", "matched", "containment",
                             F.posexplode("window").alias("at", "shingle"))
            .where(F.array_contains("wanted", F.col("shingle")))
            .groupBy("row", "id", (F.col("start") + F.col("at")).alias("shingle"))
            .agg(F.max(F.struct("matched", "containment", -F.col("template"), -F.col("start"), "license", "start")).alias("best")))
    return best.groupBy(F.col("id").alias(id_column), F.col("best.license").alias("license")).agg(
        F.max("best.containment").alias("containment"), F.min("best.start").alias("first_shingle"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every license notice in the documents."""
    return find_notices(documents(spark, root), NOTICES)
