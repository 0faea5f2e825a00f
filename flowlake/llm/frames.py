"""Small helpers that the operators of this package share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlake.session import run_dir

#: The white space that separates words in every text statistic: space, tab,
#: line feed, vertical tab, form feed and carriage return.
ASCII_SPACE = r"[\x20\x09-\x0D]+"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it was."""
    return F.translate(text, _UPPER, _LOWER)


def text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def stage(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` below ``folder`` and return the written table.

    A written table cuts the lineage: an executor lost later costs its running
    tasks, not the steps before.
    """
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_dir(spark: SparkSession, job: str) -> str:
    """A new folder for the intermediate tables of one run, below the cluster's shared folder."""
    return run_dir(spark, job)


def add_column(df: DataFrame, name: str, dtype: T.DataType,
               function: Callable[[pa.RecordBatch], pa.Array]) -> DataFrame:
    """``df`` plus a column that ``function`` computes from each Arrow batch.

    A column of that name (in any case) is replaced, as ``withColumn`` does.
    """
    rest = df.drop(name)
    schema = T.StructType([*rest.schema.fields, T.StructField(name, dtype)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, function(batch)],
                                             names=[*batch.schema.names, name])

    return rest.mapInArrow(run, schema)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores after it until ``df`` has no such column in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often ``body`` names it.

    The optimizer copies a column into the expressions that use it, also into
    functions that run for every element of an array.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def with_row_key(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(row_id, row_text, whole_text, doc): the row's id and text hash, its text, and all its columns.

    Id and text name a row even where ids are null or repeat. Rows equal in
    both get equal results, so a result by these two fits each of them. The
    columns of ``docs`` lie in one struct, where their names can't clash.
    """
    whole = text_or_empty(text)
    return docs.select(F.col(key).alias("row_id"), F.xxhash64(whole).alias("row_text"),
                       whole.alias("whole_text"), F.struct("*").alias("doc"))


def with_text(rows: DataFrame, columns: list[str], text: str, new_text: Column) -> DataFrame:
    """The columns of ``doc`` with another text; a column ``n_chars`` follows the text."""
    replaced = rows.select("doc", new_text.alias("new_text"))
    return replaced.select(*[
        F.col("new_text").alias(c) if c == text
        else F.char_length("new_text").cast("long").alias(c) if c == "n_chars"
        else F.col("doc").getField(c).alias(c) for c in columns])
