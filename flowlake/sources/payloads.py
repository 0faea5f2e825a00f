"""Collector payloads: landed JSON bodies, their validity, and the metrics inside.

A payload body is parsed once into a VARIANT (``try_parse_json``), which keeps
each metric's numbers and strings with their JSON types; every later step reads
typed values out of it with ``try_variant_get`` inside the JVM.
"""

from __future__ import annotations

import bz2
import gzip
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PAYLOAD_COLUMNS = ("payload_id", "received_at", "body")


# Where a landed file's path carries its payload id.
PAYLOAD_ID_IN_PATH = r"(?:payload_id=|payload-)(\d+)"


# Columns of a ``binaryFile`` read.
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
COMPRESSED = r"\.(gz|bz2|deflate)$"


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Landed payload files, one payload per file; gzip, bzip2 and deflate files are read transparently.

    ``payload_id`` comes from the file path (``payload_id=<n>`` or
    ``payload-<n>``; a hash of the path when absent) and ``received_at`` is the
    file's modification time.
    """
    return payloads_of_files(spark.read.schema(FILE_SCHEMA).option("recursiveFileLookup", True).format("binaryFile").load(path))


def _decompressed(content: Column, kind: Column) -> Column:
    unpack = {"gz": gzip.decompress, "bz2": bz2.decompress, "deflate": zlib.decompress}

    def run(packed, kind):
        return None if packed is None else unpack[kind](bytes(packed))

    # Without Arrow, Python gets few bodies at a time; they may be large.
    return F.udf(run, "binary", useArrow=False)(content, kind)


def payloads_of_files(raw: DataFrame) -> DataFrame:
    """Payload rows of a ``binaryFile`` read; works on streams too.

    Spark's text reader copies the whole Hadoop configuration for each file,
    under a lock that all tasks share. With one small payload per file that
    takes longer than parsing, and this reader does not do it.
    """
    path = F.col("_metadata.file_path")
    name = F.regexp_extract(path, PAYLOAD_ID_IN_PATH, 1)
    payload_id = F.coalesce(F.when(name != "", name.cast("bigint")), F.xxhash64(path))
    kind = F.regexp_extract(path, COMPRESSED, 1)
    files = raw.select(payload_id.alias("payload_id"), F.col("_metadata.file_modification_time").alias("received_at"),
                       "content", kind.alias("kind"))
    plain = F.when(F.col("kind") == "", F.col("content"))
    packed = F.when(F.col("kind") != "", F.col("content"))
    return files.select("payload_id", "received_at",
                        F.coalesce(plain, _decompressed(packed, F.col("kind"))).cast("string").alias("body"))


#: Bodies of this many bytes and more do not fit a VARIANT.
LARGEST_BODY = 1 << 27


def parsed(payloads: DataFrame) -> DataFrame:
    """Adds ``doc``, the body as a VARIANT; NULL when the body is not one complete JSON value.

    The parser stops after the first value of a text, so the body is parsed as
    the first element of an array with an end marker behind it: anything after
    the value breaks the array or moves the marker. Of repeated keys in an
    object the last one counts.
    """
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = payloads.withColumn("wrapped_body", F.expr("""try_parse_json(concat('[', body, ',"~end~"]'))"""))
    complete = F.expr("try_variant_get(wrapped_body, '$[1]', 'string') = '~end~' "
                      "AND variant_get(wrapped_body, '$[2]', 'variant') IS NULL")
    return wrapped.withColumn(
        "doc", F.when(complete, F.expr("variant_get(wrapped_body, '$[0]', 'variant')"))).drop("wrapped_body")


def malformed(doc: Column | None = None) -> Column:
    """True for a body that is not valid JSON (empty, truncated, text or HTML)."""
    return (doc if doc is not None else F.col("doc")).isNull()


def split_malformed(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, bad): every payload lands in exactly one; the literal null is good."""
    docs = parsed(payloads)
    return docs.where(~malformed()), docs.where(malformed()).select(*payloads.columns)


def _metrics_array() -> Column:
    return F.expr("""
        CASE WHEN try_variant_get(doc, '$.metrics', 'array<variant>') IS NOT NULL
               AND try_variant_get(doc, '$', 'map<string,variant>') IS NOT NULL
             THEN try_variant_get(doc, '$.metrics', 'array<variant>')
             WHEN try_variant_get(doc, '$', 'array<variant>') IS NOT NULL
             THEN try_variant_get(doc, '$', 'array<variant>')
             WHEN try_variant_get(doc, '$', 'map<string,variant>') IS NOT NULL
             THEN array(doc)
             ELSE CAST(array() AS array<variant>) END""")


def unwrapped(payloads: DataFrame) -> DataFrame:
    """(payload_id, malformed, body, metric_index, metric): one row per metric, and one for each payload without any.

    Everything that ingest needs of a payload, from one parse. ``body`` is set
    for malformed payloads only; payloads without metrics have no index.
    """
    metrics = F.posexplode_outer(F.when(~malformed(), _metrics_array()))
    return parsed(payloads).select("payload_id", malformed().alias("malformed"), F.when(malformed(), F.col("body")).alias("body"),
                                   metrics.alias("metric_index", "metric"))


def metrics_of(payloads: DataFrame) -> DataFrame:
    """One row per metric: payload_id, metric_index and ``metric`` (a VARIANT).

    Accepts a ``{"metrics": [...]}`` object, a bare array, or one metric object;
    other JSON values and invalid bodies give no rows.
    """
    docs = payloads if "doc" in payloads.columns else parsed(payloads)
    return (docs.where(~malformed())
            .select("payload_id", F.posexplode(_metrics_array()).alias("metric_index", "metric")))


def is_object() -> Column:
    """True for a metric that is a JSON object."""
    return F.expr("try_variant_get(metric, '$', 'map<string,variant>') IS NOT NULL")


def unwrap_batches(payloads: DataFrame) -> DataFrame:
    """Metrics with ``is_object``, ``tags`` as a string map and ``fields`` as compact JSON."""
    tags = F.expr("coalesce(try_variant_get(metric, '$.tags', 'map<string,string>'), "
                  "map_from_arrays(CAST(array() AS array<string>), CAST(array() AS array<string>)))")
    fields = F.expr("coalesce(to_json(try_variant_get(metric, '$.fields', 'map<string,variant>')), '{}')")
    return metrics_of(payloads).select(
        "payload_id", "metric_index", is_object().alias("is_object"),
        F.when(is_object(), tags).alias("tags"),
        F.when(is_object(), fields).alias("fields"))
