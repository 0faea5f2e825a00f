"""Digests, conversation triage and model-written text.

Digests render report rows as text with ``concat`` (so a NULL part makes the
line NULL, as plain SQL would) and join them in rank order. Triage labels
conversations with fixed rules unless the caller supplies a model. Text
generation runs a caller-supplied model over Arrow batches with
``mapInPandas``; there is no built-in model.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlake.functions import DNS_PORTS, service_name
from flowlake.operators import detect

THREAT_INSTRUCTION = (
    "The lines below name hosts with unusual traffic. Tell the colleagues who take over now which of them "
    "can wait and which can't. Give the evidence for each host in one sentence, name an everyday cause where "
    "one fits, and end with a checklist of what to do first.")

POSTURE_INSTRUCTION = (
    "You are a network security lead. Write a concise executive summary of the network's "
    "security posture from the figures below, highlighting risks and recommended priorities.")

# Risk classes a conversation can receive.
RISK_LABELS = ("Normal Traffic", "High Volume - Investigate", "Potential Data Exfiltration",
               "Possible C2 Communication", "DNS Anomaly")


def _text(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def _decimal_text(c, places: int) -> Column:
    return F.col(c).cast(f"decimal(38,{places})").cast("string")


def threat_lines(threats: DataFrame) -> DataFrame:
    """One text line per top threat, with its rank (1 = most ports)."""
    rank = F.row_number().over(Window.orderBy(F.col("unique_ports").desc(), F.col("src_ip").asc_nulls_first()))
    line = F.concat(F.lit("IP: "), F.col("src_ip"), F.lit(" ("), F.col("ip_type"), F.lit(") - "),
                    _text("unique_ports"), F.lit(" unique ports, "), _text("unique_targets"),
                    F.lit(" targets, "), _decimal_text("total_mb", 1), F.lit(" MB transferred, "),
                    _text("flows"), F.lit(" flows"))
    return threats.select(rank.alias("rank"), line.alias("line"))


def threat_digest(flows: DataFrame, sources: DataFrame | None = None, **thresholds) -> DataFrame:
    """Findings text (one line per top threat, in rank order) and the model prompt.

    The window ranks at most ``k`` rows (the top-threats cut), so it is bounded.
    Pass a source profile as ``sources`` to reuse one.
    """
    threats = (detect.top_threats_of(sources, **thresholds) if sources is not None
               else detect.top_threats(flows, **thresholds))
    lines = threat_lines(threats).where(F.col("line").isNotNull())
    findings = F.coalesce(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "line"))), lambda x: x["line"]), "\n"), F.lit(""))
    digest = lines.agg(findings.alias("findings"))
    return digest.select("findings", F.concat(F.lit(THREAT_INSTRUCTION + "\n\nFINDINGS:\n"),
                                              F.col("findings")).alias("prompt"))


def posture_digest(flows: DataFrame, sources: DataFrame | None = None, **thresholds) -> DataFrame:
    """Labelled posture lines and the executive-summary prompt; NULL if any figure is NULL."""
    p = detect.security_posture(flows, sources=sources, **thresholds)
    pct = F.round(F.try_divide(F.col("https_flows") * 100.0, F.col("total_flows")), 1)
    digest = F.concat_ws("\n",
                         F.concat(F.lit("TIME WINDOW: "), _text("first_seen"), F.lit(" to "), _text("last_seen")),
                         F.concat(F.lit("TOTAL FLOWS: "), _text("total_flows")),
                         F.concat(F.lit("TOTAL BANDWIDTH: "), _decimal_text("total_gb", 2), F.lit(" GB")),
                         F.concat(F.lit("UNIQUE SOURCE IPs: "), _text("unique_src_ips")),
                         F.concat(F.lit("UNIQUE DEST IPs: "), _text("unique_dst_ips")),
                         F.concat(F.lit("UNIQUE DEST PORTS: "), _text("unique_ports")),
                         F.concat(F.lit("HTTPS FLOWS: "), _text("https_flows"), F.lit(" ("), _text(pct), F.lit("%)")),
                         F.concat(F.lit("DNS FLOWS: "), _text("dns_flows")),
                         F.concat(F.lit("PORT SCAN CANDIDATES (>50 ports): "), _text("scan_candidates")),
                         F.concat(F.lit("DNS HEAVY HITTERS (>1000 queries): "), _text("dns_heavy_hitters")))
    complete = F.lit(True)
    for c in p.columns:
        complete = complete & F.col(c).isNotNull()
    complete = complete & pct.isNotNull()
    text = F.when(complete, digest)
    return p.select(text.alias("digest")).select(
        "digest", F.concat(F.lit(POSTURE_INSTRUCTION + "\n\n"), F.col("digest")).alias("prompt"))


def risk_class(dns_ports=DNS_PORTS, exfil_bytes: int = 10_000_000, c2_flows: int = 50,
               high_bytes: int = 10_000_000) -> Column:
    """Default triage rules, first match wins (heuristics, not a trained model)."""
    outbound = (F.col("src_type") == "Internal") & (F.col("dst_type") == "External")
    unnamed = service_name("dst_port").startswith("Port ")
    return (F.when(F.col("dst_port").isin(*dns_ports), F.lit("DNS Anomaly"))
            .when(outbound & (F.col("bytes") > exfil_bytes), F.lit("Potential Data Exfiltration"))
            .when(outbound & (F.col("flow_count") > c2_flows) & unnamed, F.lit("Possible C2 Communication"))
            .when(F.col("bytes") > high_bytes, F.lit("High Volume - Investigate"))
            .otherwise(F.lit("Normal Traffic")))


def describe_conversation() -> Column:
    return F.concat(F.col("src_type"), F.lit(" IP "), F.col("src_ip"), F.lit(" sent "),
                    _decimal_text("total_mb", 2), F.lit(" MB to "), F.col("dst_type"), F.lit(" IP "),
                    F.col("dst_ip"), F.lit(" on port "), _text("dst_port"), F.lit("/"),
                    F.col("protocol_name"), F.lit(" across "), _text("flow_count"), F.lit(" flows"))


def classify_conversations(flows: DataFrame, classifier: Callable | None = None,
                           min_bytes: int = 5_000_000, k: int = 25,
                           conversations: DataFrame | None = None) -> DataFrame:
    """Describe each large conversation and give it one of :data:`RISK_LABELS`.

    ``classifier``, when given, maps a pandas Series of descriptions to a Series
    of labels and runs batch-wise in ``mapInPandas``; labels outside the fixed
    set become NULL.
    """
    groups = detect.large_conversation_groups(flows, min_bytes, conversations)
    top = groups.orderBy(F.col("total_mb").desc_nulls_last(),
                         *[F.col(c).asc_nulls_first() for c in detect.CONVERSATION]).limit(k)
    described = top.withColumn("description", describe_conversation())
    columns = ["src_ip", "dst_ip", "dst_port", "protocol_name", "flow_count", "total_mb", "src_type",
               "dst_type", "description"]
    if classifier is None:
        return described.select(*columns, risk_class().alias("risk_class"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in described.select(*columns).schema)
    labels = set(RISK_LABELS)

    def apply(batches):
        for pdf in batches:
            out = pdf[columns].copy()
            out["risk_class"] = [x if x in labels else None for x in classifier(pdf["description"])]
            yield out

    return described.select(*columns).mapInPandas(apply, f"{schema}, risk_class string")


def generate_text(df: DataFrame, prompt_col: str, model: Callable, output_col: str,
                  max_tokens: int = 1024, temperature: float = 0.2) -> DataFrame:
    """Apply a caller-supplied text model to ``prompt_col``, batch by batch.

    ``model(prompts: list[str], max_tokens, temperature) -> list[str]`` runs on
    the executors inside ``mapInPandas``; NULL prompts give NULL text.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)

    def apply(batches):
        for pdf in batches:
            prompts = pdf[prompt_col]
            mask = prompts.notna()
            texts = [None] * len(pdf)
            if mask.any():
                produced = model(list(prompts[mask]), max_tokens, temperature)
                for i, t in zip(prompts[mask].index, produced):
                    texts[pdf.index.get_loc(i)] = t
            out = pdf.copy()
            out[output_col] = texts
            yield out

    return df.mapInPandas(apply, f"{schema}, `{output_col}` string")
