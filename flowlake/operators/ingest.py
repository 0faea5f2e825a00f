"""Metrics to landing-table rows: tagging, routing, typing and counting.

Each metric is a VARIANT; typed values come from ``try_variant_get``, which
accepts JSON numbers and numeric strings, truncates fractions, and gives NULL
for anything else. A field that is present, not JSON null, and still NULL after
typing makes the whole metric untypeable: it goes to quarantine with a reason
while the rest of its payload is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake import schemas
from flowlake.functions import protocol_number
from flowlake.operators.common import as_time
from flowlake.sources.payloads import is_object

# telemetry_type tag value -> landing table.
ROUTES = {"netflow": "netflow_v9", "syslog": "event_logs", "snmp_trap": "snmp_traps"}


def _path(*keys: str) -> str:
    return "$" + "".join(f".{k}" for k in keys)


def value(*keys: str) -> Column:
    """The raw VARIANT at ``metric.<keys>``; SQL NULL when the key is missing."""
    return F.expr(f"variant_get(metric, '{_path(*keys)}', 'variant')")


def present(*keys: str) -> Column:
    """The key exists and is not JSON null."""
    v = value(*keys)
    return v.isNotNull() & ~F.expr(f"is_variant_null(variant_get(metric, '{_path(*keys)}'))")


def typed(kind: str, *keys: str) -> Column:
    """The value as ``kind``, NULL if it can't be; true and false are no numbers."""
    found = F.expr(f"try_variant_get(metric, '{_path(*keys)}', '{kind}')")
    if kind in ("string", "boolean", "variant"):
        return found
    return F.when(kind_of(*keys) == "BOOLEAN", F.lit(None)).otherwise(found)


def text(*keys: str) -> Column:
    """String value as text; missing or JSON null gives the empty string."""
    return F.coalesce(typed("string", *keys), F.lit(""))


def has_key(*keys: str) -> Column:
    return value(*keys).isNotNull()


def kind_of(*keys: str) -> Column:
    return F.expr(f"schema_of_variant(variant_get(metric, '{_path(*keys)}'))")


def untypeable(kind: str, *keys: str) -> Column:
    return present(*keys) & typed(kind, *keys).isNull()


def tag_metrics(metrics: DataFrame, global_tags: dict[str, str] | None = None,
                host: str | None = None, now=None) -> DataFrame:
    """Add global tags and host where a metric lacks them, and a UTC ingestion-time text.

    The metric's own tag values win. ``ingestion_time`` is the metric's epoch
    ``timestamp`` (or ``now`` when it is missing or not a number) formatted as
    ``yyyy-MM-ddTHH:mm:ss.SSSZ``.
    """
    extra = dict(global_tags or {})
    if host is not None:
        extra.setdefault("host", host)
    own = F.coalesce(typed("map<string,string>", "tags"), F.create_map().cast("map<string,string>"))
    defaults = F.create_map(*[F.lit(x) for kv in extra.items() for x in kv]).cast("map<string,string>")
    missing = F.map_filter(defaults, lambda k, v: ~F.array_contains(F.map_keys(own), k))
    numeric = kind_of("timestamp").rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)")
    stamp = F.when(numeric, F.timestamp_seconds(typed("double", "timestamp"))).otherwise(as_time(now))
    return (metrics.where(is_object())
            .select("payload_id", "metric_index",
                    F.map_concat(own, missing).alias("tags"),
                    F.date_format(stamp, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("ingestion_time")))


def with_route(metrics: DataFrame) -> DataFrame:
    """Adds ``target``, the landing table of an object metric of a known kind, and ``error``, why it can't be typed."""
    target = F.when(is_object(), F.element_at(F.create_map(*[F.lit(x) for kv in ROUTES.items() for x in kv]),
                                              typed("string", "tags", "telemetry_type")))
    # A metric's kind decides which errors it can have.
    error = F.when(F.col("target") == "netflow_v9", flow_error()).when(F.col("target") == "event_logs", log_error())
    return metrics.withColumn("target", target).withColumn("error", error)


def route_metrics(metrics: DataFrame) -> DataFrame:
    """Object metrics whose ``tags.telemetry_type`` is a known kind, with their target table.

    Metrics that went through :func:`with_route` keep what it found.
    """
    routed = metrics if "target" in metrics.columns else with_route(metrics)
    return routed.where(F.col("target").isNotNull()).withColumn("kind", typed("string", "tags", "telemetry_type"))


def _first_error(checks: list[tuple[Column, str]]) -> Column:
    error = F.lit(None).cast("string")
    for bad, reason in reversed(checks):
        error = F.when(bad, F.lit(reason)).otherwise(error)
    return error


def flow_error() -> Column:
    """Why a netflow metric can't be typed, else NULL."""
    name_known = protocol_number(typed("string", "fields", "protocol")).isNotNull()
    checks = [
        (present("fields", "protocol") & (kind_of("fields", "protocol") != "STRING"),
         "protocol is not a string"),
        (untypeable("int", "fields", "src_port"), "untypeable src_port"),
        (untypeable("int", "fields", "dst_port"), "untypeable dst_port"),
        (untypeable("bigint", "fields", "in_bytes"), "untypeable in_bytes"),
        (untypeable("bigint", "fields", "in_packets"), "untypeable in_packets"),
        (~name_known & untypeable("int", "fields", "protocol_number"), "untypeable protocol_number"),
    ]
    return _first_error(checks)


def log_error() -> Column:
    """Why a syslog metric can't be typed, else NULL."""
    return _first_error([
        (untypeable("int", "fields", "severity_code"), "untypeable severity_code"),
        (untypeable("int", "fields", "facility_code"), "untypeable facility_code"),
    ])


def flows_from_metrics(metrics: DataFrame, now=None) -> DataFrame:
    """Netflow metrics typed as flow rows, with ``error`` set for untypeable ones."""
    name = text("fields", "protocol")
    return metrics.select(
        "payload_id", "metric_index",
        text("fields", "src").alias("src_ip"),
        text("fields", "dst").alias("dst_ip"),
        typed("int", "fields", "src_port").alias("src_port"),
        typed("int", "fields", "dst_port").alias("dst_port"),
        protocol_number(name, typed("int", "fields", "protocol_number")).alias("protocol"),
        name.alias("protocol_name"),
        typed("bigint", "fields", "in_bytes").alias("in_bytes"),
        typed("bigint", "fields", "in_packets").alias("in_packets"),
        text("tags", "source").alias("agent_host"),
        as_time(now).alias("ingestion_time"),
        text("tags", "host").alias("host"),
        (F.col("error") if "error" in metrics.columns else flow_error()).alias("error"))


def logs_from_metrics(metrics: DataFrame, now=None) -> DataFrame:
    """Syslog metrics typed as log rows, with ``error`` set for untypeable ones."""
    app = F.when(has_key("fields", "appname"), text("fields", "appname")).otherwise(text("tags", "appname"))
    hostname = F.when(has_key("tags", "hostname"), text("tags", "hostname")).otherwise(
        text("fields", "hostname"))
    return metrics.select(
        "payload_id", "metric_index",
        typed("int", "fields", "severity_code").alias("severity"),
        text("fields", "severity").alias("severity_name"),
        typed("int", "fields", "facility_code").alias("facility"),
        text("fields", "facility").alias("facility_name"),
        hostname.alias("hostname"),
        app.alias("app_name"),
        text("fields", "procid").alias("proc_id"),
        text("fields", "msgid").alias("msg_id"),
        text("fields", "message").alias("message"),
        as_time(now).alias("ingestion_time"),
        text("tags", "host").alias("host"),
        text("tags", "source").alias("source"),
        (F.col("error") if "error" in metrics.columns else log_error()).alias("error"))


def traps_from_metrics(metrics: DataFrame, now=None) -> DataFrame:
    """SNMP trap metrics as trap rows; the trap's other fields become sorted compact JSON."""
    def tag_or_field(key: str) -> Column:
        return F.when(has_key("tags", key), text("tags", key)).otherwise(text("fields", key))

    varbinds = F.coalesce(
        F.expr("to_json(map_filter(try_variant_get(metric, '$.fields', 'map<string,variant>'), "
               "(k, v) -> k != 'ingestion_time'))"), F.lit("{}"))
    return metrics.select(
        "payload_id", "metric_index",
        tag_or_field("oid").alias("trap_oid"),
        tag_or_field("name").alias("trap_name"),
        text("tags", "type").alias("trap_type"),
        text("tags", "source").alias("agent_address"),
        text("tags", "community").alias("community"),
        text("tags", "version").alias("version"),
        varbinds.alias("varbinds"),
        as_time(now).alias("ingestion_time"),
        text("tags", "host").alias("host"),
        text("tags", "source").alias("source"),
        F.lit(None).cast("string").alias("error"))


TYPERS = {"netflow_v9": flows_from_metrics, "event_logs": logs_from_metrics,
          "snmp_traps": traps_from_metrics}


def typed_rows(routed: DataFrame, target: str, now=None) -> DataFrame:
    """Typed rows (with ``error``) of the routed metrics bound for ``target``."""
    return TYPERS[target](routed.where(F.col("target") == target), now)


def landing_rows(typed_df: DataFrame, schema_names: list[str]) -> DataFrame:
    """Clean typed rows in the landing table's full column order; unfilled columns are NULL."""
    kinds = {n: k for n, k, _ in schemas.FLOW_COLUMNS + schemas.LOG_COLUMNS + schemas.TRAP_COLUMNS}
    present_cols = set(typed_df.columns)
    return typed_df.where(F.col("error").isNull()).select(
        *[F.col(n) if n in present_cols else F.lit(None).cast(kinds[n]).alias(n) for n in schema_names])


def ingest_counts(payloads: DataFrame) -> DataFrame:
    """Per payload: malformed flag, metrics routed, rows typed cleanly, and errors.

    One parse and one aggregate.
    """
    from flowlake.sources.payloads import unwrapped

    # A payload without metrics has one row here, which has no kind.
    rows = with_route(unwrapped(payloads)).select("payload_id", "malformed", "target", "error")
    return rows.groupBy("payload_id").agg(
        F.max("malformed").alias("malformed"), F.count("target").alias("received"), F.count("error").alias("errors")).select(
        "payload_id", "malformed", "received", (F.col("received") - F.col("errors")).alias("sent"), "errors")
