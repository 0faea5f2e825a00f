"""Batch scans of the landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES = ("netflow_v9", "event_logs", "snmp_traps")


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{tables_dir.rstrip('/')}/{name}.{fmt}"


def scan_table(spark: SparkSession, name: str, tables_dir: str | None = None,
               fmt: str = "parquet") -> DataFrame:
    """A named table: from the catalog when ``tables_dir`` is None, else ``<dir>/<name>.<fmt>``.

    The scan is lazy, so filters and column choices made later reach the
    Parquet reader as pushed filters and a pruned read schema.
    """
    if tables_dir is None:
        return spark.read.table(name)
    return spark.read.format(fmt).load(table_path(tables_dir, name, fmt))


def landing_tables(spark: SparkSession, tables_dir: str | None = None) -> dict[str, DataFrame]:
    return {name: scan_table(spark, name, tables_dir) for name in LANDING_TABLES}


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it has fewer partitions.

    CPU-heavy decoding (JSON, binary records, regular expressions) of a table
    stored in a few large files would otherwise run on a few tasks; an even
    round-robin shuffle of the raw rows keeps every core busy and cannot skew.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
