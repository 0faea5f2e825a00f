"""Tables that take each batch of rows exactly once, however often a job repeats it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "batch string, attempt string"


def commits(spark: SparkSession, base: str) -> DataFrame:
    """The batches below ``base`` that are complete, with the folder name of the attempt that counts."""
    path = f"{base}/commits"
    spark.createDataFrame([], COMMITS).write.mode("ignore").parquet(path)
    return spark.read.schema(COMMITS).parquet(path)


def write_once(spark: SparkSession, base: str, batch: str, outputs: dict[str, DataFrame]) -> bool:
    """Add ``outputs``, rows by table name, to the tables below ``base``, unless ``batch`` is there already.

    Each attempt writes to folders of its own, and counts from the moment when
    its one commit row is written. So a job may fail anywhere and run again:
    its rows appear in all tables or in none. Returns whether rows were added.
    Only one job at a time may write below ``base``.
    """
    if not commits(spark, base).where(F.col("batch") == batch).isEmpty():
        return False
    attempt = f"run-{uuid.uuid4().hex}"
    for name, rows in outputs.items():
        rows.write.parquet(f"{base}/{name}/attempt={attempt}")
    spark.createDataFrame([(batch, attempt)], COMMITS).coalesce(1).write.mode("append").parquet(f"{base}/commits")
    return True


def read_once(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The rows of all complete batches of the table ``name``."""
    return spark.read.parquet(f"{base}/{name}").join(commits(spark, base).select("attempt"), "attempt", "left_semi").drop("attempt")
