"""freshet: change-data-capture analytics on Spark.

Decodes relational and document change feeds into versioned silver tables,
resolves the latest version of each record (with soft deletes), builds an
incremental daily activity table, and computes data-quality checks,
throughput, freshness and alert states, all as DataFrame operators over
Parquet, in batch or with Structured Streaming.
"""

__version__ = "0.1.0"
