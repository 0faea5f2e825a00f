"""Mapping presets: bronze casts, silver normalization and flat OCSF gold.

A preset is a declarative spec (YAML or a dict) with three stages:

* ``bronze.preTransform``: lists of SQL select expressions applied in turn;
* ``silver.transform``: stages with ``input``, ``output`` and ``fields``;
* ``gold``: stages of the same shape producing the final tables.

Each field is ``{name, from}`` (a column), ``{name, expr}`` (a Spark SQL
expression) or ``{name, literal}``. Spark parses every expression, so a preset
becomes a chain of projections that Catalyst collapses into one. The optional
``primaryKey`` (``timeColumn`` plus ``additionalColumns``) names the
de-duplication key.

The built-in flow preset is produced by :func:`flow_preset`; the
``preset_bronze``, ``preset_silver`` and ``preset_gold`` functions run its stages.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.functions.addresses import PROFILES
from flowlake.operators import ocsf

log = logging.getLogger(__name__)

# The flow table's de-duplication key: arrival time and the 5-tuple.
DEDUP_KEY = ("ingestion_time", "src_ip", "dst_ip", "src_port", "dst_port", "protocol")

# Bronze: (output name, type, source column) for the sixteen kept flow columns.
BRONZE_COLUMNS = [
    ("ingestion_time", "TIMESTAMP", "ingestion_time"),
    ("src_ip", "STRING", "src_ip"),
    ("dst_ip", "STRING", "dst_ip"),
    ("src_port", "INT", "src_port"),
    ("dst_port", "INT", "dst_port"),
    ("protocol_num", "INT", "protocol"),
    ("protocol_name", "STRING", "protocol_name"),
    ("in_bytes", "BIGINT", "in_bytes"),
    ("in_packets", "BIGINT", "in_packets"),
    ("tcp_flags", "INT", "tcp_flags"),
    ("tos", "INT", "tos"),
    ("flow_duration_ms", "BIGINT", "flow_duration_ms"),
    ("src_as", "INT", "src_as"),
    ("dst_as", "INT", "dst_as"),
    ("agent_host", "STRING", "agent_host"),
    ("collector_host", "STRING", "host"),
]

SILVER_PASS = ("src_ip", "dst_ip", "src_port", "dst_port", "protocol_num")
SILVER_REST = ("in_bytes", "in_packets", "tcp_flags", "tos", "flow_duration_ms", "src_as",
               "dst_as", "agent_host", "collector_host", "ingestion_time")

# Keys of the gold rows' raw_data record.
GOLD_RAW_KEYS = ("src_ip", "dst_ip", "src_port", "dst_port", "protocol_num", "protocol_name",
                 "in_bytes", "in_packets", "tcp_flags", "agent_host")


def _private_sql(column: str, profile: str) -> str:
    return " OR ".join(f"{column} LIKE '{prefix}%'" for prefix in PROFILES[profile])


def _direction_sql(values: tuple, profile: str) -> str:
    return (f"CASE WHEN {_private_sql('src_ip', profile)} THEN {values[0]} "
            f"WHEN {_private_sql('dst_ip', profile)} THEN {values[1]} ELSE {values[2]} END")


def flow_preset(profile: str = "stream", product: str = ocsf.PRODUCT_NAME,
                vendor: str = ocsf.VENDOR_NAME, feature: str = ocsf.FEATURE_NAME,
                name: str = "netflow") -> dict:
    """The built-in preset mapping the flow table to flat OCSF Network Activity rows."""
    bronze = [f"CAST({src} AS {kind}) AS {out}" for out, kind, src in BRONZE_COLUMNS]
    silver = ([{"name": c, "from": c} for c in SILVER_PASS]
              + [{"name": "protocol_name", "expr": "LOWER(protocol_name)"}]
              + [{"name": c, "from": c} for c in SILVER_REST]
              + [{"name": "direction_id", "expr": _direction_sql((2, 1, 0), profile)},
                 {"name": "direction",
                  "expr": _direction_sql(("'Outbound'", "'Inbound'", "'Unknown'"), profile)}])
    constants = [
        ("activity_id", ocsf.ACTIVITY[0]), ("activity_name", ocsf.ACTIVITY[1]),
        ("category_uid", ocsf.CATEGORY[0]), ("category_name", ocsf.CATEGORY[1]),
        ("class_uid", ocsf.CLASS[0]), ("class_name", ocsf.CLASS[1]),
    ]
    gold = [{"name": n, "literal": v} for n, v in constants]
    gold += [
        {"name": "type_uid", "expr": f"CAST({ocsf.TYPE_UID} AS BIGINT)"},
        {"name": "severity_id", "literal": ocsf.SEVERITY[0]},
        {"name": "severity", "literal": ocsf.SEVERITY[1]},
        {"name": "status_id", "literal": ocsf.STATUS[0]},
        {"name": "status", "literal": ocsf.STATUS[1]},
        {"name": "time", "expr": "UNIX_MILLIS(ingestion_time)"},
        {"name": "duration", "from": "flow_duration_ms"},
    ]
    for side in ("src", "dst"):
        gold += [
            {"name": f"{side}_endpoint__ip", "from": f"{side}_ip"},
            {"name": f"{side}_endpoint__port", "from": f"{side}_port"},
            {"name": f"{side}_endpoint__autonomous_system__number", "from": f"{side}_as"},
        ]
    gold += [
        {"name": "connection_info__protocol_num", "from": "protocol_num"},
        {"name": "connection_info__protocol_name", "from": "protocol_name"},
        {"name": "connection_info__direction_id", "from": "direction_id"},
        {"name": "connection_info__direction", "from": "direction"},
        {"name": "connection_info__tcp_flags", "from": "tcp_flags"},
        {"name": "traffic__bytes_in", "from": "in_bytes"},
        {"name": "traffic__packets_in", "from": "in_packets"},
        {"name": "metadata__version", "literal": ocsf.OCSF_VERSION},
        {"name": "metadata__logged_time", "expr": "UNIX_MILLIS(ingestion_time)"},
        {"name": "metadata__product__name", "literal": product},
        {"name": "metadata__product__vendor_name", "literal": vendor},
        {"name": "metadata__product__feature__name", "literal": feature},
        {"name": "raw_data",
         "expr": "TO_JSON(NAMED_STRUCT(" + ", ".join(f"'{k}', {k}" for k in GOLD_RAW_KEYS) + "))"},
    ]
    return {
        "metadata": {"name": name},
        "primaryKey": {"timeColumn": DEDUP_KEY[0], "additionalColumns": list(DEDUP_KEY[1:])},
        "bronze": {"loadAsSingleVariant": False, "preTransform": [bronze]},
        "silver": {"transform": [{"input": name, "output": "netflow_normalized", "fields": silver}]},
        "gold": [{"input": "netflow_normalized", "output": "network_activity", "fields": gold}],
    }


def load_preset(spec) -> dict:
    """A preset from a dict, YAML text or a YAML file path."""
    if isinstance(spec, dict):
        return spec
    import yaml

    text = spec
    if "\n" not in spec and spec.endswith((".yaml", ".yml")):
        with open(spec, encoding="utf-8") as handle:
            text = handle.read()
    return yaml.safe_load(text)


_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def run_bronze(df: DataFrame, bronze: dict) -> DataFrame:
    """Apply each list of bronze select expressions in turn.

    A bare column name the input lacks is skipped with a warning, so a preset
    written for a wider source still runs on the flow table.
    """
    for step in bronze.get("preTransform") or []:
        exprs = []
        for text in step:
            text = str(text).strip()
            if _IDENTIFIER.fullmatch(text) and text not in df.columns:
                log.warning("preset bronze: input has no column %s; skipped", text)
                continue
            exprs.append(text)
        df = df.selectExpr(*exprs)
    return df


def field_column(field: dict):
    name = field["name"]
    if "from" in field:
        return F.col(field["from"]).alias(name)
    if "expr" in field:
        return F.expr(str(field["expr"]).strip()).alias(name)
    if "literal" in field:
        return F.lit(field["literal"]).alias(name)
    raise ValueError(f"preset field {name!r} has no from, expr or literal")


def run_fields(df: DataFrame, fields: list[dict]) -> DataFrame:
    return df.select(*[field_column(f) for f in fields])


def dedup_key(spec: dict) -> tuple[str, ...] | None:
    key = spec.get("primaryKey")
    if not key:
        return None
    return (key["timeColumn"], *key.get("additionalColumns", []))


def apply_preset(df: DataFrame, spec, limit: int | None = None,
                 deduplicate: bool = False) -> dict[str, DataFrame]:
    """Run a preset over ``df`` and return every stage output by name.

    With ``deduplicate`` the preset's primary key is applied with
    :func:`dedup_flows` before bronze when the input has the key columns (bronze
    may rename them), else right after bronze. ``limit`` previews each output.
    """
    spec = load_preset(spec)
    key = dedup_key(spec) if deduplicate else None
    if key and all(c in df.columns for c in key):
        df = dedup_flows(df, key)
        key = None
    name = (spec.get("metadata") or {}).get("name", "bronze")
    bronze = run_bronze(df, spec.get("bronze") or {})
    if key:
        bronze = dedup_flows(bronze, key)
    outputs = {name: bronze}
    for stage in (spec.get("silver") or {}).get("transform") or []:
        outputs[stage["output"]] = run_fields(outputs[stage["input"]], stage["fields"])
    for stage in spec.get("gold") or []:
        outputs[stage["output"]] = run_fields(outputs[stage["input"]], stage["fields"])
    if limit is not None:
        outputs = {k: v.limit(limit) for k, v in outputs.items()}
    return outputs


def preset_bronze(flows: DataFrame, spec=None) -> DataFrame:
    """Bronze stage: sixteen typed flow columns, ``protocol`` and ``host`` renamed."""
    spec = load_preset(spec) if spec is not None else flow_preset()
    return run_bronze(flows, spec["bronze"])


def preset_silver(bronze: DataFrame, profile: str = "stream", spec=None) -> DataFrame:
    """Silver stage: lower-cased protocol names and traffic direction."""
    spec = load_preset(spec) if spec is not None else flow_preset(profile)
    return run_fields(bronze, spec["silver"]["transform"][0]["fields"])


def preset_gold(silver: DataFrame, spec=None, **names) -> DataFrame:
    """Gold stage: the flat 32-column OCSF Network Activity table."""
    spec = load_preset(spec) if spec is not None else flow_preset(**names)
    return run_fields(silver, spec["gold"][0]["fields"])


def dedup_flows(flows: DataFrame, key=DEDUP_KEY) -> DataFrame:
    """One row per ``key`` value, NULLs equal; the survivor is deterministic.

    The survivor has the largest ``in_bytes`` (NULL lowest); remaining ties go
    to the smallest other columns in table order, NULLs first. It is computed
    as the minimum of one struct per key, an aggregate Spark applies before the
    shuffle as well as after, so a key repeated many times collapses on its map
    task instead of arriving whole at one reducer.
    """
    key = list(key)
    rest = [c for c in flows.columns if c not in key and c != "in_bytes"]
    order = [F.col("in_bytes").isNull().alias("_no_bytes"), (-F.col("in_bytes")).alias("_neg_bytes")]
    survivor = F.min(F.struct(*order, *[F.col(c) for c in rest], F.col("in_bytes"))).alias("_s")
    picked = flows.groupBy(*key).agg(survivor)
    return picked.select(*[F.col(c) if c in key else F.col(f"_s.{c}").alias(c)
                           for c in flows.columns])


