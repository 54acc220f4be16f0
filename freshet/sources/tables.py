"""Scans of stored tables, the append and overwrite sinks, and tables of the catalog.

A table folder holds one Parquet dataset per table, named ``<name>.parquet``.
Every read declares its schema; none is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from freshet.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read stored table ``name`` of the folder ``root`` with its declared schema."""
    return spark.read.schema(schema or TABLES[name]).parquet(table_path(root, name))


def read_messages(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a change-message table, spread over the cluster when its files give too few splits.

    Parquet splits on row groups, so a large file written as one row group is
    read, and its JSON parsed, by a single task. When the scan has fewer
    partitions than the cluster's default parallelism, the messages are
    spread round-robin first; a scan with enough splits is left alone.
    """
    messages = read_table(spark, root, name)
    parallelism = spark.sparkContext.defaultParallelism
    if messages.rdd.getNumPartitions() < parallelism:
        messages = messages.repartition(parallelism)
    return messages


def scan_table(spark: SparkSession, location: str, schema: StructType, columns: list[str] | None = None) -> DataFrame:
    """Read a silver or gold table at ``location``; only ``columns`` reach the scan when given."""
    df = spark.read.schema(schema).parquet(location)
    return df.select(*columns) if columns else df


def by_partition_column(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Rows rebalanced on the partition column before a partitioned write.

    Without it every task writes one small file into every day folder it
    touches. The rebalance is planned by adaptive execution: it merges small
    shuffle partitions and splits a day holding a large share of the rows
    across several tasks, so no day funnels into one writer.
    """
    return df.hint("rebalance", partition_by) if partition_by else df


def append_facts(df: DataFrame, location: str, partition_by: str | None = "event_date",
                 sort_by: tuple[str, ...] = ("user_id", "timestamp")) -> None:
    """Append-only fact sink: rows are sorted inside each file so Parquet statistics can skip row groups.

    The partition column leads the sort, which is the order the partitioned
    writer needs anyway, so no second sort is planned.
    """
    order = ((partition_by,) if partition_by else ()) + tuple(sort_by)
    writer = by_partition_column(df, partition_by).sortWithinPartitions(*order).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(location)


def append_versions(df: DataFrame, location: str, partition_by: str | None = None) -> None:
    """Upsert by appending newer versions; readers resolve the latest one. Nothing is rewritten."""
    writer = by_partition_column(df, partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(location)


def overwrite_table(df: DataFrame, location: str, partition_by: str | None = None) -> None:
    """Replace a table's whole content (static partition overwrite)."""
    writer = by_partition_column(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(location)


def create_table(spark: SparkSession, name: str, schema: StructType, location: str,
                 partition_by: str | None = None) -> None:
    """Register an empty table of the catalog over the folder ``location``, unless there is one of this name."""
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
    partitioned = f"PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {partitioned} LOCATION '{location}'")


def drop_table(spark: SparkSession, name: str) -> None:
    """Take a table out of the catalog, if it is there. Its files stay, so a query that reads them can finish.

    Tables whose files the catalog would delete are refused.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} wasn't created over a folder of its own; dropping it would delete its files")
        spark.sql(f"DROP TABLE {name}")


def insert_rows(df: DataFrame, name: str, partition_by: str | None = None, sort_by: tuple[str, ...] = ()) -> None:
    """Add rows to a table of the catalog, matched by column name."""
    rows = by_partition_column(df.select(df.sparkSession.table(name).columns), partition_by)
    if sort_by:
        rows = rows.sortWithinPartitions(*((partition_by,) if partition_by else ()), *sort_by)
    rows.write.insertInto(name)


def partition_dates(spark: SparkSession, location: str, column: str) -> list:
    """The values of date partition ``column`` present under ``location``, read from the folder listing."""
    from datetime import date

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    found = []
    prefix = f"{column}="
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            try:
                found.append(date.fromisoformat(name[len(prefix):]))
            except ValueError:
                continue
    return found


def _exists(spark: SparkSession, location: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(conf).exists(path)
