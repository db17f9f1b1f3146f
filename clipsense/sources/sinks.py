"""Batch sinks: SQL tables over JDBC and Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, url: str, table: str, batch_size: int = 1000,
                properties: dict | None = None) -> None:
    """Append rows to a SQL table over JDBC, ``batch_size`` rows per round trip.

    Each task opens its own connection, so the write is parallel; the table is
    created on first use when it does not exist. Existing rows are never removed.
    """
    (df.write.mode("append").option("batchsize", batch_size)
     .jdbc(url, table, properties=properties or {}))


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append to a Parquet table, optionally partitioned for pruning."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
