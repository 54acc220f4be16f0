"""Stored tables that the training-data operators read, and intermediate tables they write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freshet.session import new_run_dir
from freshet.sources.tables import table_path


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "labels"))


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Later steps then start from files that every node sees, so a lost executor costs its running tasks only.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it (case aside)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
