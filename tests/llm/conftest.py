"""Small tables that the tests of the training-data operators share."""

from __future__ import annotations

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def docs_of(spark):
    """Build a documents table from a list of texts, or of (id, text) pairs; other columns may be null."""

    def build(texts):
        rows = [(*(x if isinstance(x, tuple) else (i, x)), None, None, None) for i, x in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENT)

    return build


@pytest.fixture(scope="session")
def clashing():
    """Add columns whose names the operators use for themselves."""

    def add(df):
        return df.selectExpr("*", "1 id", "'x' keep_id", "2 component_id", "3 length", "4 `group`", "5 score",
                             "6 grade", "7 held_out", "8 shingles", "9 lines", "10 sequence_id")

    return add
