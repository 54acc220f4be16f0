"""The jobs against their reference SQL, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from table_support import assert_same_rows, data_dir, duck, duck_rows, spark_rows
from freshet.plans import catalog

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(catalog.REFERENCE_SQL))
def test_job_matches_reference_sql(spark, name, folder):
    root = data_dir(folder)
    job = catalog.JOBS[name]
    df = job(spark, root)
    json_columns = catalog.JSON_COLUMNS.get(name, ())
    actual = spark_rows(df, json_columns)
    con = duck(root)
    expected = duck_rows(con, catalog.REFERENCE_SQL[name], df.columns, json_columns)
    assert_same_rows(actual, expected)
